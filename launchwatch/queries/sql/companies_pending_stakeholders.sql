-- Holds where no attempt ledger is kept.
SELECT company_id FROM companies
