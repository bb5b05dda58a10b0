-- Each person at each company, once.
SELECT DISTINCT company_id, user_id FROM ${eligible_roles}
