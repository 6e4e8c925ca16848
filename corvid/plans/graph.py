"""The zone graph of the trips: zones are vertices, trips are weighted
directed edges.

Trips are aggregated to one edge per ordered zone pair before anything is
joined to them, so the joins and the PageRank loop work on at most
``zones x zones`` rows however many trips there are.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.operators.iterative import weighted_pagerank
from corvid.operators.relational import bounded_broadcast, top_k
from corvid.plans.trips import enrich_trips
from corvid.sources.files import stamped_path, write_snapshot
from corvid.sources.tables import read_table


def zone_vertices(zones: DataFrame) -> DataFrame:
    """One vertex per zone: ``id`` is the zone id as text."""
    return zones.select(F.col("LocationID").cast("string").alias("id"),
                        "Borough", "Zone", "service_zone")


def trip_edges(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """One edge per ordered zone pair used by a trip whose two ids are both
    zones; ``weight`` counts the trips, repeats and self-loops included."""
    ids = bounded_broadcast(zones.select("LocationID"))
    pairs = (trips.groupBy("pickup_location", "dropoff_location")
             .agg(F.count(F.lit(1)).alias("weight")))
    pairs = (pairs.join(ids, pairs["pickup_location"] == ids["LocationID"], "left_semi")
             .join(ids, pairs["dropoff_location"] == ids["LocationID"], "left_semi"))
    return pairs.select(F.col("pickup_location").cast("string").alias("src"),
                        F.col("dropoff_location").cast("string").alias("dst"),
                        "weight")


def write_route_graph(spark: SparkSession, data_dir: str, out_root: str,
                      run_ts: _dt.datetime | None = None) -> dict[str, str]:
    """Writes the vertex and edge tables as Parquet and returns their paths."""
    zones = read_table(spark, data_dir, "zones")
    trips = read_table(spark, data_dir, "trips")
    paths = {"vertices": stamped_path(out_root, "zone_vertices", run_ts),
             "edges": stamped_path(out_root, "trip_edges", run_ts)}
    write_snapshot(zone_vertices(zones), paths["vertices"])
    write_snapshot(trip_edges(trips, zones), paths["edges"])
    return paths


def run_build_route_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted zone-to-zone trip edges of the zone graph."""
    return trip_edges(read_table(spark, data_dir, "trips"),
                      read_table(spark, data_dir, "zones"))


def route_triplets(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """One row per trip edge with the attributes of both end zones."""
    e = enrich_trips(trips.select("pickup_location", "dropoff_location", "date"), zones)
    return e.select(
        F.col("pickup_location").cast("string").alias("src"),
        F.col("Pickup_Borough").alias("src_borough"),
        F.col("Pickup_Zone").alias("src_zone"),
        F.col("Pickup_service_zone").alias("src_service_zone"),
        F.col("dropoff_location").cast("string").alias("dst"),
        F.col("Dropoff_Borough").alias("dst_borough"),
        F.col("Dropoff_Zone").alias("dst_zone"),
        F.col("Dropoff_service_zone").alias("dst_service_zone"))


def run_route_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_triplets(read_table(spark, data_dir, "trips"),
                          read_table(spark, data_dir, "zones"))


def same_attribute_edges(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Edges whose two end zones have equal borough and equal service zone
    (a null matches nothing); ``edge_count`` counts trips, not pairs."""
    v = bounded_broadcast(vertices)
    s = v.select(F.col("id").alias("src"), F.col("Borough").alias("sb"),
                 F.col("service_zone").alias("ss"))
    d = v.select(F.col("id").alias("dst"), F.col("Borough").alias("db"),
                 F.col("service_zone").alias("ds"))
    return (edges.join(s, "src").join(d, "dst")
            .filter((F.col("sb") == F.col("db")) & (F.col("ss") == F.col("ds")))
            .select("src", "dst", F.col("sb").alias("Borough"),
                    F.col("ss").alias("service_zone"),
                    F.col("weight").alias("edge_count")))


def same_attribute_total(matches: DataFrame) -> DataFrame:
    """The number of matching trip edges, repeats included."""
    return matches.agg(F.sum("edge_count").cast("bigint").alias("total_edges"))


def run_same_attribute_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    zones = read_table(spark, data_dir, "zones")
    return same_attribute_edges(trip_edges(read_table(spark, data_dir, "trips"), zones),
                                zone_vertices(zones))


def zone_pagerank(trips: DataFrame, zones: DataFrame, reset: float = 0.17,
                  tol: float = 0.01) -> DataFrame:
    """Weighted PageRank of the zones, highest first."""
    ranks = weighted_pagerank(zone_vertices(zones).select("id"),
                              trip_edges(trips, zones), reset=reset, tol=tol)
    return ranks.select("id", "pagerank").orderBy(F.col("pagerank").desc(), "id")


def top_ranked_zones(ranks: DataFrame, k: int = 5) -> DataFrame:
    return top_k(ranks, [F.col("pagerank").desc(), F.col("id")], k)


def run_zone_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_pagerank(read_table(spark, data_dir, "trips"),
                         read_table(spark, data_dir, "zones"))


def run_top_ranked_zones(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` highest-ranked zones with their borough and zone name."""
    zones = read_table(spark, data_dir, "zones")
    top = top_ranked_zones(zone_pagerank(read_table(spark, data_dir, "trips"), zones), k)
    return (top.join(zone_vertices(zones), "id")
            .select("id", "Borough", "Zone", "pagerank")
            .orderBy(F.col("pagerank").desc(), "id"))


# SQL statements of the same results, over tables named trips and zones.

BUILD_ROUTE_GRAPH_SQL = """
SELECT CAST(t.pickup_location AS VARCHAR) AS src,
       CAST(t.dropoff_location AS VARCHAR) AS dst, count(*) AS weight
FROM trips t
WHERE t.pickup_location IN (SELECT LocationID FROM zones)
  AND t.dropoff_location IN (SELECT LocationID FROM zones)
GROUP BY 1, 2
"""

ROUTE_TRIPLETS_SQL = """
SELECT CAST(t.pickup_location AS VARCHAR) AS src, p.Borough AS src_borough,
       p.Zone AS src_zone, p.service_zone AS src_service_zone,
       CAST(t.dropoff_location AS VARCHAR) AS dst, d.Borough AS dst_borough,
       d.Zone AS dst_zone, d.service_zone AS dst_service_zone
FROM trips t
JOIN zones p ON t.pickup_location = p.LocationID
JOIN zones d ON t.dropoff_location = d.LocationID
"""

SAME_ATTRIBUTE_EDGES_SQL = """
SELECT CAST(t.pickup_location AS VARCHAR) AS src,
       CAST(t.dropoff_location AS VARCHAR) AS dst,
       p.Borough AS Borough, p.service_zone AS service_zone, count(*) AS edge_count
FROM trips t
JOIN zones p ON t.pickup_location = p.LocationID
JOIN zones d ON t.dropoff_location = d.LocationID
WHERE p.Borough = d.Borough AND p.service_zone = d.service_zone
GROUP BY 1, 2, 3, 4
"""
