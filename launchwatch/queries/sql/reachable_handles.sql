SELECT DISTINCT company_id, handle FROM stakeholders WHERE company_id IS NOT NULL AND handle <> ''
