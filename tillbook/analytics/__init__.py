"""Management reports on branches, wallets and customers."""
