"""Data recovery jobs that go beyond the standard load. They propose fixes without modifying the ledger."""
