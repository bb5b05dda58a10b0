SELECT * FROM ${after_enrichment product_standing}
