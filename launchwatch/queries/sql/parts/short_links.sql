-- The usable short link of each redirect URL.
SELECT request_url AS redirect_url, target_url AS short_url FROM ${latest_lookups shorten} WHERE target_url <> ''
