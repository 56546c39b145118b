"""Card -> account -> holder chain and the holder's report identity.

The owner lookup is built once from the three dimensions (it grows with the
number of cards, not with transactions) and joined to transactions by
``card_num``. It is not force-broadcast: adaptive execution broadcasts it when
it is small and otherwise plans a sort-merge join, splitting a hot card's
partition with its skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudmart.functions.columns import full_name, remove_spaces


def distinct_cards(cards: DataFrame) -> DataFrame:
    """Cards with exact repeated rows counted once."""
    return cards.dropDuplicates()


def holder_identity(holders: DataFrame) -> DataFrame:
    """How the report shows a holder: stored passport, full name, phone."""
    return holders.select(
        "client_id",
        F.col("passport_num").alias("passport"),
        full_name("last_name", "first_name", "patronymic").alias("fio"),
        "phone",
    )


def normalize_passport(holders: DataFrame) -> DataFrame:
    """Holders' passports with every space removed, the key blacklist entries
    are matched on (``1000 000001`` matches ``1000000001``)."""
    return holders.select("client_id", "passport_num", remove_spaces("passport_num").alias("passport_key"))


def owner_lookup(cards: DataFrame, accounts: DataFrame, holders: DataFrame) -> DataFrame:
    """One row per card with a complete chain to a holder: card, account and its
    contract end, holder, passport (stored and space-free), passport expiry and
    report identity. Keys match by exact text."""
    acc = accounts.select("account", F.col("valid_to").alias("account_valid_to"), F.col("client").alias("client_id"))
    hol = holders.select(
        "client_id",
        "passport_num",
        remove_spaces("passport_num").alias("passport_key"),
        "passport_valid_to",
        full_name("last_name", "first_name", "patronymic").alias("fio"),
        "phone",
    )
    return (
        distinct_cards(cards)
        .select("card_num", "account")
        .join(acc, "account")
        .join(hol, "client_id")
    )


def with_card_owner(tx: DataFrame, owners: DataFrame) -> DataFrame:
    """Transactions with their card, account and holder; a broken link drops the
    transaction."""
    return tx.join(owners, "card_num")


def orphan_transactions(tx: DataFrame, cards: DataFrame, accounts: DataFrame, holders: DataFrame) -> DataFrame:
    """Transactions that cannot be traced to a holder, with the first broken link
    (``card``, ``account`` or ``client``)."""
    c = distinct_cards(cards).select("card_num", F.col("account").alias("_account"), F.lit(True).alias("_card"))
    a = accounts.select(F.col("account").alias("_account"), F.col("client").alias("_client"), F.lit(True).alias("_acc"))
    h = holders.select(F.col("client_id").alias("_client"), F.lit(True).alias("_holder"))
    chain = c.join(a, "_account", "left").join(h, "_client", "left")
    out = tx.select("trans_id", "card_num").join(chain, "card_num", "left")
    link = (
        F.when(F.col("_card").isNull(), F.lit("card"))
        .when(F.col("_acc").isNull(), F.lit("account"))
        .when(F.col("_holder").isNull(), F.lit("client"))
    )
    return out.withColumn("broken_link", link).filter(F.col("broken_link").isNotNull()).select(
        "trans_id", "card_num", "broken_link"
    )
