SELECT * FROM paper_entries SEMI JOIN {expect_or_drop} USING (entry_id)
