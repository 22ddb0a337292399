"""Jobs over the lending tables: curation, enrichment, reports and refreshes."""
