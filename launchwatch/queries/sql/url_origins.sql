SELECT request_url, target_url, ${origin_of target_url} AS origin, ${domain_of target_url} AS domain_key
FROM ${latest_lookups redirect}
