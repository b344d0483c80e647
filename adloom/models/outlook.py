"""Project ad delivery states with a Markov chain per platform."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adloom.reports.facts import get_lifecycle_reports
from adloom.schemas import AD_KEY


def count_daily_transitions(unified: DataFrame) -> DataFrame:
    """Count transitions (``moves``) from ``lifecycle_status`` to ``next_status`` on consecutive days, per platform.

    Where ``next_status`` is null, ``last_days`` counts the ads that were last seen in that status.
    """
    # An ad's daily status comes from its latest report that day; ties are broken by the smallest status.
    negated_time_of_day = F.to_date("timestamp_utc").cast("timestamp_ntz") - F.col(
        "timestamp_utc"
    )
    latest_status = F.min(F.struct(negated_time_of_day, "lifecycle_status"))[
        "lifecycle_status"
    ]
    ad_window = Window.partitionBy(*AD_KEY).orderBy("day")
    days_to_next = F.datediff(F.lead("day").over(ad_window), "day")
    return (
        get_lifecycle_reports(unified)
        .groupBy(*AD_KEY, F.to_date("timestamp_utc").alias("day"))
        .agg(latest_status.alias("lifecycle_status"))
        .withColumns(
            {
                "next_status": F.when(
                    days_to_next == 1, F.lead("lifecycle_status").over(ad_window)
                ),
                "is_last_day": days_to_next.isNull(),
            }
        )
        .groupBy("platform", "lifecycle_status", "next_status")
        .agg(
            F.count("next_status").alias("moves"),
            F.count_if("is_last_day").alias("last_days"),
        )
    )


def project_states(unified: DataFrame, steps: int = 14) -> DataFrame:
    """Project the expected number of ads per platform and state, from now to ``steps`` days ahead.

    Each platform's group has one row per observed pair of states, regardless of the number of ads.
    """

    def project_platform(transitions: pd.DataFrame) -> pd.DataFrame:
        states = sorted(set(transitions["lifecycle_status"]))
        state_index = {state: index for index, state in enumerate(states)}
        counts = transitions["moves"].to_numpy()
        is_transition = transitions["next_status"].notna().to_numpy()
        state_ids = np.fromiter(
            map(state_index.get, transitions["lifecycle_status"]), int
        )
        source = state_ids[is_transition]
        target = np.fromiter(
            map(state_index.get, transitions["next_status"][is_transition]), int
        )
        outgoing_counts = np.bincount(state_ids, counts)
        probabilities = counts[is_transition] / outgoing_counts[source]
        expected = [np.bincount(state_ids, transitions["last_days"])]
        for _ in range(steps):
            inflow = np.bincount(
                target, expected[-1][source] * probabilities, len(states)
            )
            expected.append(inflow + expected[-1] * (outgoing_counts == 0))
        return pd.DataFrame(
            {
                "platform": transitions["platform"].iloc[0],
                "step": np.repeat(np.arange(steps + 1), len(states)),
                "lifecycle_status": states * (steps + 1),
                "expected_ads": np.concatenate(expected),
            }
        )

    schema = "platform string, step int, lifecycle_status string, expected_ads double"
    return (
        count_daily_transitions(unified)
        .groupBy("platform")
        .applyInPandas(project_platform, schema)
    )
