"""DataFrame-to-DataFrame operators of the load: parsing, relational and audit steps."""
