"""Tillbook cleans, repairs, audits and models the ledgers of mobile-wallet shops on Apache Spark."""
