"""Detect communities of airports that exchange more traffic than their sizes would predict.

Plain label propagation collapses the network into the largest hub's community. This module
maximizes modularity instead, running both steps of the Louvain method (Blondel et al., 2008) in
parallel: merging whole communities and moving individual airports. Modularity alone can leave weak
communities whose traffic is mostly external, so these are then merged until none remain.
"""

import logging
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flightlake.network.links import filter_network_flights
from flightlake.schema import ROUTE
from flightlake.sources.scratch import Stored, store

log = logging.getLogger(__name__)

# Only allow moves into a larger community, so that two concurrent moves cannot swap labels.
_TARGET_IS_LARGER = (
    "(target_traffic > own OR target_traffic = own AND hash(target) < hash(community))"
)


def detect_communities(flights: DataFrame, min_gain: float = 0.0) -> DataFrame:
    """Return each airport's `community`, labelled by its busiest member, with cohesion metrics.

    `traffic` counts an airport's flown departures and arrivals, and `internal_share` is the
    fraction of that traffic within its community. `community_share` is the same fraction for the
    whole community and always exceeds 0.5. The search stops when an iteration of merges and moves
    improves modularity by no more than `min_gain`.
    """
    search = _CommunitySearch(flights)
    for iteration in count():
        previous_modularity = search.modularity
        search.merge_communities()
        # Concurrent moves can conflict; if modularity drops, retry with half of the airports.
        if search.move_airports("true") < 0:
            search.move_airports(f"xxhash64({iteration}, airport_code) < 0")
        if search.modularity - previous_modularity <= min_gain:
            break
    while search.absorb_loose_communities():
        pass
    log.info("The communities have a modularity of %.4f", search.modularity)
    return _summarize_communities(search.ties.rows)


class _CommunitySearch:
    """Track the best assignment so far as each airport's `traffic` per `target` community."""

    def __init__(self, flights: DataFrame):
        routes = filter_network_flights(flights).groupBy(*ROUTE).count()
        symmetric_edges = routes.selectExpr(
            """stack(2, origin_airport, destination_airport, destination_airport, origin_airport)
               AS (airport_code, partner)""",
            "count AS traffic",
        )
        self.links = store(
            symmetric_edges, "links", traffic="coalesce(sum(traffic), 1)"
        )
        self.total = f"{self.links.metrics['traffic']}D"
        self.ties = self._ties(
            self.links.rows.selectExpr(
                "*", "airport_code AS community", "partner AS target"
            )
        )

    @property
    def modularity(self) -> float:
        return self.ties.metrics["modularity"]

    def merge_communities(self) -> float:
        """Merge each community into its best neighbour, unless merges into it gain more."""
        community_edges = self.ties.rows.groupBy(
            "community", "target", "target_traffic"
        ).agg(
            expr("sum(traffic) AS shared"),
            expr("sum(sum(traffic)) OVER (PARTITION BY community) AS own"),
        )
        merge_candidates = (
            community_edges.selectExpr(
                "*", f"shared * {self.total} - double(own) * target_traffic AS gain"
            )
            .filter(f"gain > 0 AND {_TARGET_IS_LARGER}")
            .groupBy("community")
            .agg(expr("max(struct(gain, -hash(target), target)) AS wish"))
        )
        merges = (
            merge_candidates.selectExpr(
                """stack(2, community, wish.gain, wish.target, wish.target, -wish.gain, NULL)
                   AS (community, urge, target)"""
            )
            .groupBy("community")
            .agg(expr("if(sum(urge) > 0, max(target), NULL) AS joined"))
        )
        assignments = self.ties.rows.select("airport_code", "community").distinct()
        return self._adopt_if_better(
            assignments.join(self.ties.as_lookup(merges), "community", "left")
        )

    def move_airports(self, predicate: str) -> float:
        """Move each airport matching the SQL `predicate` to the community with the highest gain."""
        other_traffic = "(target_traffic - if(community = target, own, 0))"
        is_eligible = (
            f"gain > 0 AND (community = target OR {predicate} AND {_TARGET_IS_LARGER})"
        )
        best_move = (
            f"max(if({is_eligible}, struct(gain, community = target, target), NULL))"
        )
        return self._adopt_if_better(
            self.ties.rows.selectExpr(
                "*", "sum(traffic) OVER (PARTITION BY airport_code) AS own"
            )
            .selectExpr(
                "*", f"traffic * {self.total} - double(own) * {other_traffic} AS gain"
            )
            .groupBy("airport_code", "community")
            .agg(expr(f"{best_move}.target AS joined"))
        )

    def absorb_loose_communities(self) -> bool:
        """Merge communities with at most 50% internal traffic; return False if there are none.

        Each proposes merging into the neighbour whose traffic it accounts for the largest share of.
        Conflicts are resolved in favour of the highest share, so at least one merge is applied.
        """
        community_edges = self.ties.rows.groupBy(
            "community", "target", "target_traffic"
        ).agg(expr("sum(traffic) AS shared"))
        candidate_struct = "struct(shared / target_traffic AS pull, community, target)"
        merge_candidates = store(
            community_edges.groupBy("community")
            .agg(
                expr(f"max(if(community <> target, {candidate_struct}, NULL)) AS wish"),
                expr("sum(if(community = target, shared, -shared)) AS surplus"),
            )
            .filter("surplus <= 0"),
            "loose-communities",
        )
        if merge_candidates.row_count == 0:
            return False
        merges = (
            merge_candidates.rows.selectExpr(
                "explode(array(community, wish.target)) AS community", "wish"
            )
            .groupBy("community")
            .agg(expr("max(wish) AS strongest"))
            .filter("strongest.community = community")
            .selectExpr("community", "strongest.target AS joined")
        )
        assignments = self.ties.rows.select("airport_code", "community").distinct()
        self.ties = self._regrouped(
            assignments.join(merge_candidates.as_lookup(merges), "community", "left")
        )
        return True

    def _adopt_if_better(self, proposal: DataFrame) -> float:
        """Apply the proposal if it improves modularity, and return its modularity gain."""
        proposed_traffic = self._regrouped(proposal)
        gain = proposed_traffic.metrics["modularity"] - self.modularity
        if gain > 0:
            self.ties = proposed_traffic
        return gain

    def _regrouped(self, proposal: DataFrame) -> Stored:
        """Recompute traffic using each airport's `joined` label, falling back to `community`."""
        assignments = self.ties.as_lookup(
            proposal.selectExpr(
                "airport_code", "coalesce(joined, community) AS community"
            )
        )
        partners = assignments.toDF("partner", "target")
        return self._ties(
            self.links.rows.join(assignments, "airport_code").join(partners, "partner")
        )

    def _ties(self, labelled_edges: DataFrame) -> Stored:
        community_traffic = labelled_edges.groupBy(
            "airport_code", "community", "target"
        ).agg(
            expr("sum(traffic) AS traffic"),
            expr("sum(sum(traffic)) OVER (PARTITION BY target) AS target_traffic"),
        )
        excess_traffic = (
            f"sum(traffic * (int(community = target) - target_traffic / {self.total}))"
        )
        # Round so that floating-point summation order cannot affect which assignment is chosen.
        return store(
            community_traffic,
            "ties",
            modularity=f"round(coalesce({excess_traffic}, 0) / {self.total}, 9)",
        )


def _summarize_communities(community_traffic: DataFrame) -> DataFrame:
    airports = community_traffic.groupBy(
        "airport_code", expr("community AS label")
    ).agg(
        expr("sum(traffic) AS traffic"),
        expr("sum(if(community = target, traffic, 0)) AS internal"),
    )
    community_window = "OVER (PARTITION BY label)"
    return airports.selectExpr(
        "airport_code",
        f"min_by(airport_code, struct(-traffic, airport_code)) {community_window} AS community",
        f"int(count(*) {community_window}) AS community_size",
        "traffic",
        "internal / traffic AS internal_share",
        f"sum(internal) {community_window} / sum(traffic) {community_window} AS community_share",
    )
