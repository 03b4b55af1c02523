"""Column expressions: dates and ranges, money, trimming, patterns, JSON decoding."""
