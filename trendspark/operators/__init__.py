"""DataFrame operators: cleaning, keywords, records, bursts, dumps and reports."""
