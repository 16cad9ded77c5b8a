"""Spread each territory's visits evenly over the week by moving customers to other weekdays.

Customers of a territory with the same visits are interchangeable. So they are counted by
their week (which phases they are visited in on which weekday), and the search for better
days moves whole numbers of them at once. It works on a few hundred counts per territory,
however many customers that has; afterwards the customers are dealt to the moves.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routewise.operators.common import deal_out
from routewise.operators.schedule import first_stop_per_customer

DAYS = range(2, 7)  # Monday to Friday
PHASES = range(4)


def balanced_days(weeks: dict[str, int]) -> list[tuple[str, str, int]]:
    """New weekdays for the customers of one territory: (week, days, customers).

    A week is written as a weekday and a set of phases (bits) for each day with visits, such as
    ``2:15 5:1``; ``days`` holds the new weekday of each. Days move one at a time, the most
    useful move first, until none makes the loads more even. No load exceeds the highest at
    the start, and the days of a customer stay different.
    """
    phases = {week: [int(day.split(":")[1]) for day in week.split()] for week in weeks}
    placed = Counter({(week, tuple(int(day.split(":")[0]) for day in week.split())): n for week, n in weeks.items()})
    load = {(day, phase): 0 for day in DAYS for phase in PHASES}
    for (week, days), n in placed.items():
        for day, bits in zip(days, phases[week]):
            for phase in PHASES:
                load[day, phase] += n * (bits >> phase & 1)
    highest = max(load.values())
    while True:
        best = (0, None)
        for (week, days), n in placed.items():
            for at, day in enumerate(days):
                visited = [phase for phase in PHASES if phases[week][at] >> phase & 1]
                for new in set(DAYS) - set(days):
                    room = min(highest - load[new, phase] for phase in visited)
                    # The k-th customer moved still helps while 2 * (k - 1) * phases is less than this.
                    gain = sum(load[day, phase] - load[new, phase] - 1 for phase in visited)
                    if n and room > 0 and gain > 0:
                        many = min(n, room, -(-gain // (2 * len(visited))))
                        saved = 2 * many * gain - 2 * len(visited) * many * (many - 1)
                        best = max(best, (saved, (week, days, at, new, many, visited)), key=lambda move: move[0])
        if best[1] is None:
            return [(week, " ".join(map(str, days)), n) for (week, days), n in sorted(placed.items()) if n]
        week, days, at, new, many, visited = best[1]
        placed[week, days] -= many
        placed[week, (*days[:at], new, *days[at + 1 :])] += many
        for phase in visited:
            load[days[at], phase] -= many
            load[new, phase] += many


def route_day_rebalancing(stops: DataFrame) -> DataFrame:
    """The weekday that each customer's visits of a weekday move to, or stay on.

    Returns customer_id, old_day, territory, visits (how many of the four phases) and new_day.
    Slots without a customer, phase or weekday, and those on weekends, are left out; customers
    without a territory are balanced among themselves.
    """
    slots = stops.where("customer_id is not null and phase between 1 and 4 and day_of_week between 2 and 6")
    by_day = slots.groupBy("customer_id", "day_of_week").agg(F.bit_or(F.element_at(F.array(*[F.lit(1 << p) for p in PHASES]), F.col("phase"))).alias("bits"))
    days = F.array_sort(F.collect_list(F.concat_ws(":", "day_of_week", "bits")))
    customers = (
        by_day.groupBy("customer_id")
        .agg(F.array_join(days, " ").alias("week"))
        .join(first_stop_per_customer(stops).select("customer_id", "territory"), "customer_id")
    )
    weeks = customers.groupBy("territory", "week").agg(F.count("*").alias("customers"))

    def balance(territory: pd.DataFrame) -> pd.DataFrame:
        found = balanced_days(dict(zip(territory["week"], territory["customers"].tolist())))
        out = pd.DataFrame(found, columns=["week", "days", "customers"])
        out["upto"] = out.groupby("week")["customers"].cumsum()
        return out.assign(territory=territory["territory"].iloc[0], after=out["upto"] - out["customers"])[
            ["territory", "week", "days", "after", "upto"]
        ]

    moves = weeks.groupBy("territory").applyInPandas(balance, "territory string, week string, days string, after long, upto long")
    dealt = deal_out(customers, ["territory", "week"], "customer_id", moves)
    days = dealt.select("customer_id", "territory", F.split("week", " ").alias("old"), F.split("days", " ").alias("new"))
    return days.select("customer_id", "territory", F.inline(F.arrays_zip("old", "new"))).select(
        "customer_id",
        F.split("old", ":")[0].cast("int").alias("old_day"),
        "territory",
        F.bit_count(F.split("old", ":")[1].cast("int")).alias("visits"),
        F.col("new").cast("int").alias("new_day"),
    )
