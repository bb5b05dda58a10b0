SELECT product_id, company_id, ${domain_of company_url} AS domain_key FROM ${company_candidates} WHERE outcome = 'match'
