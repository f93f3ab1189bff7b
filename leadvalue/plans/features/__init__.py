"""One row of features per application, from the sales star schema and four enrichment feeds."""
