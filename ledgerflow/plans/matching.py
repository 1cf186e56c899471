"""Match invoices to clients, and clients to each other, by name.

Fuzzy matching runs on distinct name keys, and the results are joined back to clients at the end.
A heavily skewed name, such as one on a third of all rows, is therefore matched only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, struct, when

from ledgerflow.functions.billing import name_key
from ledgerflow.functions.money import money_sum
from ledgerflow.functions.text import strip
from ledgerflow.operators.components import connected_components
from ledgerflow.operators.edit_distance import find_similar_texts
from ledgerflow.operators.joins import Lookup
from ledgerflow.plans.ledger import Ledger
from ledgerflow.storage.scratch import checkpoint


def resolve_by_name(export: DataFrame, clients: DataFrame) -> DataFrame:
    """Match exported invoices without a known account to a unique client by bill-to name.

    `client_id` is null unless exactly one client matches; `n_candidates` is the number of matches.
    """
    client_lookup = Lookup.of(_select_name_keys(clients), "client_id")
    candidates = client_lookup.rows.groupBy("name_key").agg(
        count("*").alias("n_candidates"),
        when(count("*") == 1, F.min("client_id")).alias("client_id"),
    )
    invoices = export.select("row_id", strip("account").alias("client_id"), "bill_to")
    unmatched = client_lookup.join(invoices, "anti").select(
        "row_id", name_key("bill_to").alias("name_key")
    )
    resolved = Lookup.of(candidates, "name_key").join(unmatched, "left")
    return resolved.drop("name_key").fillna({"n_candidates": 0})


def suggest_clients(
    export: DataFrame, clients: DataFrame, max_distance: int = 2
) -> DataFrame:
    """For each bill-to name without an account, find clients whose name is within `max_distance` edits."""
    billed_names = (
        export.where(isnull("account"))
        .select(name_key("bill_to").alias("probe"))
        .dropna()
    )
    billed_names = checkpoint(
        billed_names.groupBy("probe").agg(count("*").alias("n_rows"))
    )
    clients = checkpoint(_select_name_keys(clients).dropna())
    matches = find_similar_texts(
        billed_names.select("probe"),
        clients.select("name_key").distinct(),
        max_distance,
    )
    matches = Lookup.of(matches.join(billed_names, "probe"), "target")
    return matches.join(clients.withColumnRenamed("name_key", "target")).select(
        col("probe").alias("name_key"), "client_id", "distance", "n_rows"
    )


def find_duplicate_groups(ledger: Ledger, max_distance: int = 1) -> DataFrame:
    """Assign each client to a duplicate group using connected components over similar names.

    Each row includes the group's id (its lowest client id), size and invoiced total.
    """
    totals = ledger.invoices.groupBy("client_id").agg(F.sum("total").alias("total"))
    clients = checkpoint(
        _select_name_keys(ledger.clients).join(totals, "client_id", "left")
    )
    names = checkpoint(clients.select("name_key").dropna().distinct())
    edges = find_similar_texts(names, names, max_distance).where(
        col("probe") < col("target")
    )
    components = connected_components(edges.select("probe", "target")).toDF(
        "name_key", "component"
    )

    # Each client without a name forms a singleton group.
    group_key = struct(
        coalesce("component", "name_key").alias("name"),
        when(isnull("name_key"), col("client_id")).alias("loner"),
    )
    members = (
        Lookup.of(components, "name_key")
        .join(clients, "left")
        .withColumn("group", group_key)
    )
    groups = members.groupBy("group").agg(
        F.min("client_id").alias("group_id"),
        count("*").alias("group_size"),
        money_sum("total").alias("group_total"),
    )
    return (
        Lookup.of(groups, "group")
        .join(members.select("client_id", "group"))
        .drop("group")
    )


def _select_name_keys(clients: DataFrame) -> DataFrame:
    return clients.select("client_id", name_key("client_name").alias("name_key"))
