"""Low-cost approximate distinct counts of scraped data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    date_format,
    explode,
    lit,
    nullif,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from cardcensus.functions.times import utc_month
from cardcensus.sources.warehouse import Warehouse

# A sketch keeps 2^14 hashes: it is exact up to that many values, with a standard error of 0.8% beyond.
SKETCH_BITS = 14


def approx_distinct_certs(spark: SparkSession, location: str) -> DataFrame:
    """Estimate distinct certificates and card pages per sport, for each month and for the period 'all'.

    Records are scanned once to build monthly theta sketches, which are then merged for 'all'. A theta
    sketch retains the smallest hashes, so row order and duplicates don't affect the result.
    """
    monthly_sketches_df = (
        Warehouse(spark, location)
        .read("grade_rows")
        .groupBy("sport", utc_month("scraped_at").alias("month"))
        .agg(
            theta_sketch_agg(nullif("cert_number", lit("")), SKETCH_BITS).alias(
                "certs"
            ),
            # Sketches skip empty strings, so hash the URL to count an empty one as a distinct value.
            theta_sketch_agg(xxhash64("card_url"), SKETCH_BITS).alias("pages"),
        )
    )
    period = explode(array(date_format("month", "yyyy-MM"), lit("all")))
    estimates = (
        theta_sketch_estimate(theta_union_agg(name, SKETCH_BITS)).alias(
            f"approx_{name}"
        )
        for name in ("certs", "pages")
    )
    return (
        monthly_sketches_df.withColumn("period", period)
        .groupBy("sport", "period")
        .agg(*estimates)
    )
