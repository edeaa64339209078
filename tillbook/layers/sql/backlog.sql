SELECT * FROM paper_entries
