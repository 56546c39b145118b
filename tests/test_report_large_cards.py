"""Cards too large for one task are flagged as all others."""

import pytest

from fraudmart.operators import sequences
from fraudmart.plans import catalog as C


@pytest.mark.parametrize("large", [0, 20])
def test_large_cards_get_the_same_rules(spark, small_dir, monkeypatch, large):
    plain = C.transaction_mart(spark, small_dir)
    monkeypatch.setattr(sequences, "LARGE_GROUP", large)
    ranged = C.transaction_mart(spark, small_dir)
    assert plain.count() == ranged.count() > 0
    assert plain.exceptAll(ranged).isEmpty()


def test_window_rules_shuffle_no_card_again(spark, small_dir):
    from fraudmart.operators.report import flagged
    from fraudmart.plans.sources import Sources

    s = Sources(spark, small_dir)
    broadcast = "spark.sql.autoBroadcastJoinThreshold"
    histories = [s.terminal_history, s.blacklist_history]
    before = spark.conf.get(broadcast)
    owners = s.owners.localCheckpoint()  # of unknown size, as for millions of cards
    try:
        spark.conf.set(broadcast, "1MB")
        rows = flagged(s.transactions, owners, *histories, scratch=s.scratch)
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(broadcast, before)
    assert plain_exchanges(plan) == 2


def test_cards_are_compared_before_owners_widen_their_rows(spark, small_dir):
    from fraudmart.operators.report import flagged
    from fraudmart.plans.sources import Sources

    s = Sources(spark, small_dir)
    rows = flagged(s.transactions, s.owners, s.terminal_history, s.blacklist_history, scratch=s.scratch)
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert "fio" not in plan[plan.index("Window [") :].split("Window [")[1].split("\n")[0]
    assert plan.index("Join LeftOuter, (card_num") < plan.index("Window [")


def plain_exchanges(plan):
    return sum("Exchange hashpartitioning" in line for line in plan.splitlines())
