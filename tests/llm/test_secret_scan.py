"""Tests for secret scanning. All credentials in this file are fake."""

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cardcensus.llm.queries import secret_spans
from cardcensus.llm.secret_scan import (
    NoveltyScorer,
    build_compression_dictionary,
    scan_secrets,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    SAMPLE,
    corpus,
    collect_checked_rows,
    load_sample_texts,
    sha256,
)
from tests.support import sample

SECRET_KINDS = ["assign", "access", "hex"]
HIGH_ENTROPY_TOKEN = "q7Zr2XkT9vLp4Wm8NcYd3HsB"


def find_expected_spans(text: str, group: int = 2) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    assignments = re.finditer(assignment_pattern, text, re.I | re.A)
    spans = [
        ("assign", *match.span(group)) for match in assignments if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0])))


def scan_texts(spark, texts: list[str]) -> list[list[tuple[str, str]]]:
    rows = sorted(
        collect_checked_rows(scan_secrets(corpus(spark, enumerate(texts)))),
        key=lambda row: row["doc_id"],
    )
    return [
        [
            (span["kind"], row["text"][span["start"] : span["end"]])
            for span in row["secrets"]
        ]
        for row in rows
    ]


def test_known_pattern_spans_match_reference(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "PassWD",
        "api_key",
        "APIKEY",
        "ſecret",
        "toKen",
        ":",
        "=",
        " ",
        '"',
        "'",
        "\n",
        "😀",
        "é",
    ]
    fragments += ["AKIA", "ABCD1234", "0123456789ab", "abc", "x"]
    rows = [(doc_id, "".join(rng.choices(fragments, k=60))) for doc_id in range(1500)]
    rows += [
        *EDGE_CASE_ROWS,
        (7, "é " * 300_000 + "secret: at-the-end"),
        (8, "AKIA" + "B" * 16 + " AKIA" + "B" * 15),
    ]
    actual = collect_checked_rows(scan_secrets(corpus(spark, rows)))
    assert len(actual) == len(rows)
    for row in actual:
        spans = [
            (span["kind"], span["start"], span["end"])
            for span in row["secrets"]
            if span["kind"] in SECRET_KINDS
        ]
        assert spans == find_expected_spans(row["text"] or "")
    assert {span["kind"] for row in actual for span in row["secrets"]} >= set(
        SECRET_KINDS
    )


def test_reports_high_entropy_strings_only_in_sensitive_contexts(spark):
    sensitive = [
        f"Authorization: Bearer {HIGH_ENTROPY_TOKEN}",
        f"postgres://admin:{HIGH_ENTROPY_TOKEN}@db.example",
        f"the signing key is {HIGH_ENTROPY_TOKEN}.\nI repeat: {HIGH_ENTROPY_TOKEN}",
    ]
    benign = [
        f"the picture {HIGH_ENTROPY_TOKEN} shows a cat",
        f"a key\n{HIGH_ENTROPY_TOKEN}",
        "Authorization: Bearer your_api_key_goes_here",
        "Authorization: Bearer " + "x" * 30,
        "auth(settings.DATABASE_PASSWORD)",
        "def qzv_wrk_frobnitz_jx(): pass\nqzv_wrk_frobnitz_jy = 1\nkey(qzv_wrk_frobnitz_jz)",
    ]
    actual = scan_texts(spark, [*sensitive, f"ghp_{HIGH_ENTROPY_TOKEN}", *benign])
    assert actual == [[("novel", HIGH_ENTROPY_TOKEN)]] * len(sensitive) + [
        [("novel", f"ghp_{HIGH_ENTROPY_TOKEN}")]
    ] + [[]] * len(benign)


def test_reports_every_line_of_private_key(spark):
    # Fake key material generated from random characters.
    rng = random.Random(3)
    lines = [
        "".join(rng.choices(string.ascii_letters + string.digits + "+/", k=64))
        for _ in range(25)
    ]
    header = "-----BEGIN RSA PRIVATE KEY-----"
    footer = "-----END RSA PRIVATE KEY-----"
    block, separators = [header, *lines, "Zq8x0w==", footer], [
        "\n",
        "\r\n",
        "\\n",
        "\n# ",
    ]
    suffix = f"\nthe picture {HIGH_ENTROPY_TOKEN}"
    truncated_key = "\n".join([header, "Proc-Type: 4,ENCRYPTED", "", *lines]) + suffix
    public_key = "\n".join(block).replace("PRIVATE", "PUBLIC")
    actual = scan_texts(
        spark,
        [
            *(separator.join(block) + suffix for separator in separators),
            truncated_key,
            public_key,
        ],
    )
    expected = [
        *([*lines[:-1], separator.join(block[-3:-1])] for separator in separators),
        lines,
        [],
    ]
    assert actual == [
        [("novel", line) for line in expected_lines] for expected_lines in expected
    ]


def test_reports_value_on_line_after_key(spark):
    # Fake config snippets and values.
    other_token = "Jf5uG0aEo1iRyC6hVbKx4MzP"
    multiline_configs = [
        f"api_key:\n  {HIGH_ENTROPY_TOKEN}\npicture: {other_token}",
        f'{{"token":\r\n{" " * 60}"{HIGH_ENTROPY_TOKEN}"}}',
        f"secret: >-  # rotated\n  {HIGH_ENTROPY_TOKEN}",
        f"auth:\n  token:\n    {HIGH_ENTROPY_TOKEN}",
    ]
    actual = scan_texts(
        spark,
        [
            *multiline_configs,
            f"keys:\n  - {HIGH_ENTROPY_TOKEN}\n  - {other_token}",
            "api_key:\n  your_api_key_goes_here",
        ],
    )
    assert actual == [[("novel", HIGH_ENTROPY_TOKEN)]] * len(multiline_configs) + [
        [("novel", HIGH_ENTROPY_TOKEN), ("novel", other_token)],
        [],
    ]
    assert scan_texts(
        spark, [f"- name: API_KEY\n  value: {HIGH_ENTROPY_TOKEN}{other_token}"]
    ) == [[("novel", HIGH_ENTROPY_TOKEN + other_token)]]


def test_reports_full_password_with_special_characters(spark):
    # Fake passwords.
    passwords_by_template = {
        'pwd = "{}"': "q7$Zr!2X#kT9 &vL*p4@Wm",
        "DB_PWD: '{}', user: 'me'": 'x9#Kq"2!vZ',
        "pwd = {} # rotated": "u3^Tn!8B%dQ1&yH",
        '"passphrase":\n  "{}"': f'{HIGH_ENTROPY_TOKEN}!x\\"7#',
    }
    benign = [
        'author = "Quillon V. Zebrowitz"',
        'pwd = "${DB_PWD}"',
        'pwd = "********"',
        "pwd = os.getcwd()",
    ]
    actual = scan_texts(
        spark,
        [
            *(
                template.format(password)
                for template, password in passwords_by_template.items()
            ),
            *benign,
        ],
    )
    assert actual == [
        [("novel", password)] for password in passwords_by_template.values()
    ] + [[]] * len(benign)


def test_reports_known_pattern_only_once(spark):
    assert scan_texts(
        spark, [f"token = '{HIGH_ENTROPY_TOKEN}'", "password: aaaaaaaa"]
    ) == [
        [("assign", HIGH_ENTROPY_TOKEN)],
        [("assign", "aaaaaaaa")],
    ]


def test_frequent_corpus_words_are_not_novel(spark):
    text = "session quovzrixtaj_plemwugdhyb"
    assert scan_texts(spark, [text])[0] != []
    assert scan_texts(spark, [text, *["Quovzrixtaj and plemwugdhyb."] * 20])[0] == []


@pytest.mark.parametrize(
    "alphabet", [string.ascii_letters + string.digits, "0123456789ABCDEF"]
)
def test_nearly_all_random_keys_are_novel(alphabet):
    rng = random.Random(2)
    scorer = NoveltyScorer(b"a dictionary of some ordinary words")
    keys = ["".join(rng.choices(alphabet, k=32)) for _ in range(200)]
    assert sum(scorer.novelty(f"key: {key}", 5, 37) >= 0.85 for key in keys) >= 195


def test_empty_corpus_has_no_secrets(spark):
    assert build_compression_dictionary(corpus(spark, []))
    assert scan_texts(spark, []) == []


def test_query_assignment_spans_start_at_keyword(spark, tmp_path):
    expected = {
        "😀 Token = 'abcdef' secret=short": "assign:2:17",
        "api_key:" + "0a" * 12: "assign:0:32,hex:8:32",
        "AKIA" + "B" * 16 + "TOKEN=abcdef": "access:0:25,assign:20:32",
        None: "",
    }
    pq.write_table(
        pa.table({"doc_id": range(len(expected)), "text": list(expected)}),
        tmp_path / "documents.parquet",
    )
    actual = [
        (row.spans, row.base_sha256)
        for row in sorted(secret_spans(spark, tmp_path).collect())
    ]
    assert actual == [(spans, sha256(spans)) for spans in expected.values()]


def test_secret_spans_query_on_sample_data(spark):
    texts = load_sample_texts()
    rows = secret_spans(spark, sample(SAMPLE)).collect()
    assert len(rows) == len(texts) and any(row.n_assign for row in rows)
    for row in rows:
        spans = find_expected_spans(texts[row.doc_id], group=0)
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert [row.n_assign, row.n_access, row.n_hex] == [
            sum(span[0] == kind for span in spans) for kind in SECRET_KINDS
        ]
        assert row.base_sha256 == sha256(",".join(formatted_spans))
        assert set(formatted_spans) <= set(row.spans.split(","))
