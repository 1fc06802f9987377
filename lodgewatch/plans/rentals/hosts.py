"""Entity resolution for host accounts that belong to the same operator."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewatch.functions.text import strip_ascii, upper_ascii
from lodgewatch.operators.combine import join_lookup
from lodgewatch.operators.components import with_component
from lodgewatch.plans.inputs import JobInputs
from lodgewatch.scratch import materialize


def find_licence_networks(listings: DataFrame) -> DataFrame:
    """Assign each host in the typed listings to a network, a connected component of hosts that share licences.

    The network ID is its lowest host ID. Licences without a digit, such as 'Exempt', create no edges. Each holder of a
    licence is linked only to the holder with the lowest ID, so the edge count grows at most linearly with listings.
    """
    licence = upper_ascii(strip_ascii("license")).alias("licence")
    host_licences = listings.filter("host_id IS NOT NULL").groupBy("host_id", licence)
    host_licences = materialize(
        host_licences.agg(F.count("*").alias("listings")), "licences"
    )
    numbered_licences = host_licences.filter("licence RLIKE '[0-9]'").selectExpr(
        "licence", "host_id AS a"
    )
    shared_licences = (
        numbered_licences.groupBy("licence")
        .agg(F.min("a").alias("b"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = join_lookup(numbered_licences, shared_licences, ["licence"]).select(
        "a", "b"
    )

    hosts = with_component(
        host_licences.groupBy("host_id").agg(F.sum("listings").alias("listings")),
        "host_id",
        edges,
    )
    networks = hosts.groupBy("component").agg(
        F.min("host_id").alias("network_id"),
        F.count("*").alias("network_hosts"),
        F.sum("listings").alias("network_listings"),
    )
    return join_lookup(hosts, networks, ["component"]).drop("component", "listings")


def host_licence_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group host accounts into operators through chains of shared licence numbers."""
    return find_licence_networks(JobInputs(spark, data_dir).typed_listings)
