SELECT * FROM paper_entries p
ANTI JOIN {paper_ledger} l ON l.myphone IS NOT DISTINCT FROM p.myphone AND l.broken_rules != ''
