"""Reports and audits over the landed and stored tables, implemented as DataFrame transformations."""
