"""Reader for map layer files: one nested JSON document for each layer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The part of a layer document that is read.  ``arcs`` nests two deep for a polygon and three for several, so it
#: stays text: a field read as text keeps its nested JSON.
LAYER_SCHEMA = """objects map<string, struct<geometries: array<struct<
    type: string, id: string, arcs: string, properties: struct<name: string>>>>>"""


def _parts(arcs: str = "arcs") -> Column:
    """The polygons of a shape, each an array of rings, whose entries number the shared borders they follow."""
    several = F.from_json(arcs, "array<array<array<string>>>")
    one = F.array(F.from_json(arcs, "array<array<string>>"))
    return F.when(F.col("type") == "MultiPolygon", several).otherwise(one)


def read_layers(spark: SparkSession, path: str) -> DataFrame:
    """One row for each shape of all layer files under ``path``, its geometry untouched.

    Columns: ``layer, id, type, name, arcs``; ``polygons``; ``rings`` in all polygons; ``arc_refs``, the entries of
    all rings.  Files are read in parallel, each document by one task.
    """
    documents = spark.read.schema(LAYER_SCHEMA).option("multiLine", "true").json(path)
    shapes = documents.select(F.explode("objects").alias("layer", "content")).select("layer", F.inline("content.geometries"))
    # The text is the file's own: only white space goes, which can't be part of a number.
    shapes = shapes.withColumn("arcs", F.regexp_replace("arcs", r"\s+", ""))
    rings = F.flatten("parts")
    return shapes.withColumn("parts", _parts()).select(
        "layer", "id", "type", F.col("properties.name").alias("name"), "arcs",
        F.size("parts").cast("long").alias("polygons"), F.size(rings).cast("long").alias("rings"),
        F.size(F.flatten(rings)).cast("long").alias("arc_refs"))
