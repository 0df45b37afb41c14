"""Jobs that aggregate monitoring samples into counters, histograms, recent statistics and profiles."""
