"""Build the table lineage graph from the dependencies declared in model projects."""

from pyspark.sql import DataFrame

IS_MODEL_OR_SOURCE = "resource_type IN ('model', 'source')"


def filter_table_nodes(nodes: DataFrame) -> DataFrame:
    """Return model and source nodes with a non-null `fqn`. Several may map to the same table."""
    return nodes.filter(f"{IS_MODEL_OR_SOURCE} AND fqn IS NOT NULL")


def get_declared_tables(nodes: DataFrame) -> DataFrame:
    """Return the distinct `fqn` values of all models and sources."""
    return filter_table_nodes(nodes).select("fqn").distinct()


def explode_dependencies(nodes: DataFrame) -> DataFrame:
    """Explode `depends_on` into one row per node and distinct non-null `dependency` id."""
    exploded = nodes.selectExpr(
        "*", "explode(array_distinct(depends_on)) AS dependency"
    )
    return exploded.filter("dependency IS NOT NULL")


def lineage_edges(nodes: DataFrame, within_project: bool = False) -> DataFrame:
    """Return distinct edges from each table a model reads (`upstream`) to its own (`downstream`).

    Tests, unknown ids and self-references produce no edge. With `within_project`, an id is
    resolved only within the project that references it, as manifest ids require.
    """
    return build_project_edges(nodes, within_project).drop("project_name").distinct()


def build_project_edges(nodes: DataFrame, within_project: bool = False) -> DataFrame:
    """Return `lineage_edges` with the downstream model's `project_name`, without deduplicating."""
    scope_keys = ["project_name"] if within_project else []
    tables = filter_table_nodes(nodes)
    dependencies = explode_dependencies(tables.filter("resource_type = 'model'"))
    upstream_tables = tables.selectExpr(
        *scope_keys, "node_id AS dependency", "fqn AS upstream"
    )
    return (
        dependencies.selectExpr("project_name", "dependency", "fqn AS downstream")
        .join(upstream_tables, [*scope_keys, "dependency"])
        .filter("upstream != downstream")
        .select("upstream", "downstream", "project_name")
    )
