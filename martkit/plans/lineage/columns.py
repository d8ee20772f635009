"""Trace model columns back to the source columns they are computed from."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, expr, lit

from martkit.operators.paths import distances_from, transitive_closure
from martkit.operators.relational import first_per_key, repartition_if_small, union_all
from martkit.plans.lineage.declared import filter_table_nodes
from martkit.plans.lineage.model_sql import (
    extract_column_references,
    parse_select_blocks,
)
from martkit.scratch import checkpoint, scratch_table

_COLUMN_KEY = ["relation", "column_name"]
_UPSTREAM_COLUMN_KEY = ["read_relation", "read_column"]


def trace_columns(nodes: DataFrame, physical_columns: DataFrame) -> DataFrame:
    """Return one row per model column and origin, tracing through all intermediate models.

    `nodes` must include `compiled_code`; `physical_columns` has the `fqn` and `column_name` of
    columns known to exist. An origin is a `source_fqn` and `source_column`, classified by `outcome`:

    - `traced`: a column of a declared source.
    - `partial`: a column of a table that is neither a declared source nor a parsed model.
    - `generated`: a value the upstream model `source_fqn` computes from no column, such as a count.
    - `unresolved`: a reference in the model `source_fqn` that matches no table or is ambiguous.
    - `constant`: no origin, because the column references no other column.
    - `cyclic`: no origin, because all of the column's references lead to cycles.
    - `unsupported`: a single row for a model whose SQL cannot be parsed, or that selects `*` from
      a table with an unknown schema.
    """
    required_columns = [
        "node_id",
        "project_name",
        "resource_type",
        "fqn",
        "compiled_code",
    ]
    nodes = checkpoint(filter_table_nodes(nodes).select(*required_columns))
    models = nodes.filter("resource_type = 'model' AND compiled_code IS NOT NULL")
    models = scratch_table(first_per_key(models, ["fqn"], ["node_id", "project_name"]))
    blocks = checkpoint(parse_select_blocks(repartition_if_small(models)))
    table_columns = checkpoint(
        physical_columns.select("fqn", "column_name")
        .toDF(*_UPSTREAM_COLUMN_KEY)
        .dropna()
        .distinct()
    )

    references = scratch_table(extract_column_references(blocks.filter("matched")))
    unresolved_wildcards = (
        _find_wildcard_selects(references)
        .filter("NOT is_block")
        .join(table_columns, "read_relation", "left_anti")
    )
    unparsed = blocks.filter("NOT matched").select("fqn")
    unsupported = checkpoint(
        unparsed.union(unresolved_wildcards.select("fqn")).distinct()
    )
    references = scratch_table(references.join(unsupported, "fqn", "left_anti"))

    columns = scratch_table(_resolve_relation_columns(references, table_columns))
    column_edges = scratch_table(
        _build_column_edges(references, columns, table_columns)
    )
    graph_edges = column_edges.filter("read_relation IS NOT NULL").selectExpr(
        "struct(read_relation AS relation, read_column AS column_name) AS upstream",
        "struct(relation, column_name) AS downstream",
    )
    roots = checkpoint(_find_root_nodes(column_edges, columns, nodes))
    reachable = distances_from(
        roots, scratch_table(graph_edges.filter("upstream != downstream").distinct())
    )
    origins = reachable.join(roots.withColumnRenamed("node", "origin"), "origin")
    traced = _resolve_column_origins(
        columns.filter("relation = fqn"), origins.select("node.*", "*")
    )
    return union_all([traced, unsupported.withColumn("outcome", lit("unsupported"))])


def _find_wildcard_selects(references: DataFrame) -> DataFrame:
    """Return each `read_relation` that a `relation` selects `*` from.

    `is_block` is true when it is a SELECT block of the same model rather than a table.
    """
    return (
        references.filter("read_column = '*'")
        .selectExpr("fqn", "relation", "explode_outer(candidates) AS read_relation")
        .selectExpr("*", "startswith(read_relation, fqn || '#') <=> true AS is_block")
    )


def _resolve_relation_columns(
    references: DataFrame, table_columns: DataFrame
) -> DataFrame:
    """Return the output columns of every `relation` in the models, expanding `*` wildcards."""
    wildcards = _find_wildcard_selects(references)
    named_columns = references.filter("column_name != '*'").select("fqn", *_COLUMN_KEY)
    expanded_columns = wildcards.join(table_columns, "read_relation").select(
        "fqn", "relation", "read_column"
    )
    direct_columns = checkpoint(named_columns.union(expanded_columns).distinct())
    block_edges = (
        wildcards.filter("is_block").select("read_relation", "relation").distinct()
    )
    block_closure = transitive_closure(block_edges.toDF("upstream", "downstream"))
    inherited_columns = direct_columns.join(block_closure, expr("relation = upstream"))
    return direct_columns.union(
        inherited_columns.select("fqn", "downstream", "column_name")
    ).distinct()


def _build_column_edges(
    references: DataFrame, columns: DataFrame, table_columns: DataFrame
) -> DataFrame:
    """Map each column to the columns it reads. `read_relation` is null for unresolved names."""
    defined_columns = columns.selectExpr(
        "relation AS read_relation", "column_name AS read_column", "fqn"
    )
    wildcard_columns = (
        defined_columns.filter("read_relation != fqn")
        .select(_UPSTREAM_COLUMN_KEY)
        .union(table_columns)
    )
    wildcard_edges = _find_wildcard_selects(references).join(
        wildcard_columns, "read_relation"
    )
    known_columns = checkpoint(
        defined_columns.select(_UPSTREAM_COLUMN_KEY)
        .union(table_columns)
        .distinct()
        .withColumn("has", lit(True))
    )
    is_single_table = (
        "size(candidates) = 1 AND NOT startswith(candidates[0], fqn || '#')"
    )
    read_relation_expr = f"""CASE
        WHEN count(has) = 1 THEN max(read_relation) FILTER (WHERE has)
        WHEN read_column IS NOT NULL AND {is_single_table} THEN candidates[0] END AS read_relation"""
    named_edges = (
        references.filter("column_name != '*'")
        .distinct()
        .withColumn("read_relation", explode_outer("candidates"))
        .join(known_columns, _UPSTREAM_COLUMN_KEY, "left")
        .groupBy(*references.columns)
        .agg(expr(read_relation_expr))
    )
    all_edges = union_all(
        [named_edges, wildcard_edges.withColumn("column_name", col("read_column"))]
    )
    return all_edges.select("fqn", *_COLUMN_KEY, *_UPSTREAM_COLUMN_KEY)


def _find_root_nodes(
    column_edges: DataFrame, columns: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return each root `node` of the column lineage graph with the origin it represents."""
    internal_roots = column_edges.filter("read_relation IS NULL").selectExpr(
        "struct(relation, column_name) AS node",
        "fqn AS source_fqn",
        "read_column AS source_column",
        "if(read_column IS NULL, 'generated', 'unresolved') AS outcome",
    )
    sources = nodes.filter("resource_type = 'source'").selectExpr(
        "fqn", "'traced' AS outcome"
    )
    # A parsed model fully defines its table's schema, even if the table is also a source.
    parsed_models = columns.selectExpr("fqn", "'unresolved' AS outcome")
    outcome = F.max("outcome").alias("outcome")
    table_outcomes = checkpoint(
        sources.union(parsed_models).groupBy("fqn").agg(outcome)
    )
    external_roots = (
        column_edges.filter("read_relation IS NOT NULL")
        .selectExpr("read_relation AS relation", "read_column AS column_name")
        .join(columns, _COLUMN_KEY, "left_anti")
        .join(table_outcomes, expr("relation = fqn"), "left")
        .selectExpr(
            "struct(relation, column_name)", *_COLUMN_KEY, "nvl(outcome, 'partial')"
        )
    )
    return internal_roots.union(external_roots).distinct()


def _resolve_column_origins(columns: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the origins of model `columns`.

    A value generated by the model itself is reported, as `constant`, only if the column has no
    other origin.
    """
    is_self_generated = "outcome = 'generated' AND source_fqn = fqn"
    origin_struct = "struct(source_fqn, source_column, outcome)"
    other_origins = (
        f"collect_set({origin_struct}) FILTER (WHERE NOT ({is_self_generated}))"
    )
    return (
        columns.join(origins, _COLUMN_KEY, "left")
        .groupBy("fqn", "column_name")
        .agg(expr(f"{other_origins} AS origins"), expr("count(outcome) > 0 AS has_end"))
        .selectExpr("*", "inline_outer(origins)")
        .withColumn("outcome", expr("nvl(outcome, if(has_end, 'constant', 'cyclic'))"))
        .drop("origins", "has_end")
    )
