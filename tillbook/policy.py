"""Business constants used by ledger repair, pricing and the data quality rules."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Policy:
    """Tariff and limits for one chain of shops. Amounts are in whole currency units and all bounds are inclusive."""

    # Opening balance for a wallet's first transaction, depending on whether that transaction is outgoing.
    first_opening_outgoing: int = 100_000
    first_opening_other: int = 0
    # A receive transaction that brings a wallet to the threshold cashes out its full balance to the till.
    cashout_threshold: int = 190_000
    wallet_cap: int = 200_000
    # The fee is charged per step of the amount, with partial steps rounded up.
    fee: int = 5
    receive_fee_step: int = 500
    send_fee_step: int = 1_000
    vip_transactions: int = 2_880
    # Date range of the accounting period.
    first_date: date = date(2015, 1, 1)
    last_date: date = date(2026, 12, 31)
    # Network prefixes accepted for customers' phones and for the shops' own wallets.
    customer_prefixes: tuple[str, ...] = ("010", "011", "012", "015")
    wallet_prefixes: tuple[str, ...] = ("010", "012")


DEFAULT_POLICY = Policy()
