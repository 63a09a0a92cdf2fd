"""Column expressions: exact ratios, text, months, CSV, HTML, URLs and the trend model."""
