"""Enrich the catalog with the descriptions, ownership and tags declared in model projects.

Several nodes may map to the same table. Their tags are merged; all other fields come from the
table's primary node, which is the first when ordered by node ID and then project name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    expr,
    get,
    inline,
    lit,
    struct,
    transform,
)

from martkit.functions.scalars import join_with_dots, non_empty, array_or_empty
from martkit.operators.relational import first_per_key
from martkit.plans.lineage.declared import filter_table_nodes

# Classification prefix for tags declared in model projects.
DEFAULT_TAG_CLASSIFICATION = "dbt_tags"


def get_primary_nodes(nodes: DataFrame, *fields: str) -> DataFrame:
    """Return each declared `fqn` with a `node` struct holding its primary node's ID and `fields`."""
    candidates_df = filter_table_nodes(nodes).select(
        "fqn", "node_id", "project_name", *fields
    )
    primary_nodes_df = first_per_key(
        candidates_df, ["fqn"], ["node_id", "project_name"]
    )
    return primary_nodes_df.select("fqn", struct("node_id", *fields).alias("node"))


def apply_documentation(
    entities: DataFrame, nodes: DataFrame, overwrite: bool = True
) -> DataFrame:
    """Update entities with their declared descriptions, owner, PII flag and refresh schedule.

    If `overwrite` is False, only null or empty descriptions are filled. A null or empty declared
    value never replaces an existing one.
    """
    primary_nodes_df = get_primary_nodes(nodes, "description", "column_docs", "meta")
    updated_df = entities.join(primary_nodes_df, "fqn", "left").withColumns(
        {**_build_description_updates(overwrite), **_build_ownership_updates()}
    )
    return updated_df.select(*entities.columns)


def preview_descriptions(entities: DataFrame, nodes: DataFrame) -> DataFrame:
    """Preview table and column descriptions with overwrite on (`overwritten`) and off (`filled`)."""
    primary_nodes_df = get_primary_nodes(nodes, "description", "column_docs")
    table_struct = _build_description_struct(
        "table", lit(None), col("description"), col("node.description")
    )
    column_structs = transform(
        array_compact("column_list"),
        lambda c: _build_description_struct(
            "column",
            c.column_name,
            c.description,
            _get_column_description(c.column_name),
        ),
    )
    existing = col("old")
    documented = col("documented")
    return (
        entities.join(primary_nodes_df, "fqn", "left")
        .select(
            "fqn", inline(concat(array(table_struct), array_or_empty(column_structs)))
        )
        .withColumn(
            "overwritten", _merge_description(existing, documented, overwrite=True)
        )
        .withColumn("filled", _merge_description(existing, documented, overwrite=False))
        .drop("old", "documented")
    )


def resolve_ownership(entities: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each entity's owner, PII flag and refresh schedule, with its primary node's ID."""
    updates = [value.alias(name) for name, value in _build_ownership_updates().items()]
    primary_nodes_df = get_primary_nodes(nodes, "meta")
    return entities.join(primary_nodes_df, "fqn", "left").select(
        "fqn", "node.node_id", *updates
    )


def get_entity_tags(
    nodes: DataFrame, classification: str = DEFAULT_TAG_CLASSIFICATION
) -> DataFrame:
    """Return distinct `fqn`, `column_name` and `tag` rows, with tags prefixed by `classification`.

    Table-level tags have a null `column_name`.
    """
    return get_project_tags(nodes, classification).drop("project_name").distinct()


def get_project_tags(
    nodes: DataFrame, classification: str = DEFAULT_TAG_CLASSIFICATION
) -> DataFrame:
    """Return the `get_entity_tags` rows with each declaring node's `project_name`, keeping duplicates."""
    table_tags = expr("array(struct(string(NULL) AS column_name, tags))")
    column_tags = expr("""transform(
        filter(column_docs, c -> c.column_name IS NOT NULL),
        c -> struct(c.column_name AS column_name, c.tags AS tags))""")
    return (
        filter_table_nodes(nodes)
        .select(
            "fqn",
            "project_name",
            inline(concat(table_tags, array_or_empty(column_tags))),
        )
        .selectExpr("fqn", "column_name", "explode(tags) AS tag", "project_name")
        .filter("tag != ''")
        .withColumn("tag", join_with_dots(lit(classification), "tag"))
    )


def build_data_dictionary(entities: DataFrame, nodes: DataFrame) -> DataFrame:
    """Full outer join the physical columns of active entities with the documented columns.

    `presence` indicates whether a column is physical only, documented only or both.
    """
    physical_df = explode_distinct_columns(
        entities.filter("NOT deleted"), "column_list", "physical"
    )
    column_docs_df = get_primary_nodes(nodes, "column_docs").select(
        "fqn", "node.column_docs"
    )
    documented_df = explode_distinct_columns(
        column_docs_df, "column_docs", "documented"
    )
    return physical_df.join(documented_df, ["fqn", "column_name"], "full").selectExpr(
        "fqn",
        "column_name",
        "physical.data_type",
        "coalesce(nullif(documented.description, ''), physical.description) AS description",
        """CASE
            WHEN documented IS NULL THEN 'physical_only'
            WHEN physical IS NULL THEN 'documented_only'
            ELSE 'both' END AS presence""",
    )


def explode_distinct_columns(
    tables: DataFrame, array_col: str, output_col: str
) -> DataFrame:
    """Explode `array_col` to one row per `fqn` and `column_name`.

    The first array element with each name is returned as `output_col`.
    """
    deduplicated_sql = (
        f"filter({array_col}, (c, i) -> array_position(names, c.column_name) = i + 1)"
    )
    return (
        tables.selectExpr("fqn", array_col, f"{array_col}.column_name AS names")
        .selectExpr("fqn", f"explode({deduplicated_sql}) AS {output_col}")
        .selectExpr("fqn", f"{output_col}.column_name", output_col)
    )


def _build_description_updates(overwrite: bool) -> dict[str, Column]:
    def update_column_description(column: Column) -> Column:
        description = _merge_description(
            column.description, _get_column_description(column.column_name), overwrite
        )
        return column.withField("description", description)

    return {
        "description": _merge_description(
            col("description"), col("node.description"), overwrite
        ),
        "column_list": transform("column_list", update_column_description),
    }


def _build_ownership_updates() -> dict[str, Column]:
    return {
        "owner_name": coalesce(non_empty("node.meta.owner"), "owner_name"),
        "contains_pii": coalesce("node.meta.contains_pii", "contains_pii"),
        "refresh_schedule": coalesce(
            non_empty("node.meta.refresh_schedule"), "refresh_schedule"
        ),
    }


def _merge_description(existing: Column, documented: Column, overwrite: bool) -> Column:
    candidates = [documented] if overwrite else [existing, documented]
    return coalesce(*map(non_empty, candidates), existing)


def _get_column_description(column_name: Column) -> Column:
    """Return the description from the first `node.column_docs` entry matching `column_name`."""
    matches = F.filter(
        "node.column_docs", lambda entry: entry.column_name == column_name
    )
    return get(matches, 0).description


def _build_description_struct(
    scope: str, column_name: Column, existing: Column, documented: Column
) -> Column:
    return struct(
        lit(scope).alias("scope"),
        column_name.cast("string").alias("column_name"),
        existing.alias("old"),
        documented.alias("documented"),
    )
