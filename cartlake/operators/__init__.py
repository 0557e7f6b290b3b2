"""DataFrame -> DataFrame building blocks: latest record, rules, audits, ranking."""
