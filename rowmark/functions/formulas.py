"""Parse Spark SQL expressions using the library's semantics for missing values and division.

Parsing is delegated to Spark. This module only validates the identifiers in the expression tree
and rewrites its comparisons and divisions.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, SparkSession

from rowmark.errors import SchemaError

# Rewrite templates by node kind. ``self`` is the node, and ``a`` and ``b`` are its operands.
_COMPARISONS = [
    "EqualTo",
    "LessThan",
    "LessThanOrEqual",
    "GreaterThan",
    "GreaterThanOrEqual",
]
_PREDICATES = ["In", "Like", "ILike", "RLike", "between"]
_TEMPLATES = {
    **dict.fromkeys(_COMPARISONS + _PREDICATES, "coalesce(self, false)"),
    "!=": "coalesce(a != b, false)",
    "Divide": "nanvl(IF(double(b) = 0, double(a) * double('inf'), double(a) / double(b)), NULL)",
}

_NAME_NODES = ("UnresolvedAttribute", "UnresolvedNamedLambdaVariable")
# These nodes reference columns or tables indirectly, bypassing identifier validation.
_UNSUPPORTED_NODES = (
    "Star",
    "Subquery",
    "Exists",
    "UnresolvedIdentifier",
    "UnresolvedRegex",
)


def parse_formula(
    spark: SparkSession, formula: str, allowed_names: Collection[str], table: str
) -> Column:
    """Parse a formula that references only ``allowed_names``, optionally qualified by ``table``."""
    parse = spark._jsparkSession.sessionState().sqlParser().parseExpression

    def with_children(node, children: list):
        return (
            node.withNewChildren(spark._jvm.PythonUtils.toSeq(children))
            if children
            else node
        )

    def substitute(template, bindings: dict):
        if _get_node_kind(template) == "UnresolvedAttribute":
            return bindings[template.name()]
        return with_children(
            template,
            [
                substitute(child, bindings)
                for child in _seq_to_list(template.children())
            ],
        )

    def rewrite(node, names_in_scope: set[str]):
        kind = _get_node_kind(node)
        if any(unsupported in kind for unsupported in _UNSUPPORTED_NODES):
            raise SchemaError(
                f"a formula may use columns and variables only by name: {formula}"
            )
        if kind in _NAME_NODES:
            _require_known_name(_seq_to_list(node.nameParts()), names_in_scope, table)
        if kind == "LambdaFunction":
            names_in_scope = names_in_scope | {
                argument.name().lower() for argument in _seq_to_list(node.arguments())
            }
        if kind == "!=":
            node = node.child()
        operands = [
            rewrite(child, names_in_scope) for child in _seq_to_list(node.children())
        ]
        node = with_children(node, operands)
        if kind not in _TEMPLATES:
            return node
        return substitute(
            parse(_TEMPLATES[kind]), {"self": node, **dict(zip("ab", operands))}
        )

    as_column = getattr(
        spark._jvm, "org.apache.spark.sql.classic.ExpressionUtils"
    ).column
    return Column(
        as_column(rewrite(parse(formula), {name.lower() for name in allowed_names}))
    )


def _require_known_name(
    name_parts: Sequence[str], names_in_scope: set[str], table: str
) -> None:
    name = (
        name_parts[1]
        if len(name_parts) > 1 and name_parts[0].lower() == table
        else name_parts[0]
    )
    if name.lower() not in names_in_scope:
        raise SchemaError(f"{name!r} is neither a column nor a variable")


def _get_node_kind(node) -> str:
    """Return the node's class name, or the function name if it is a function call."""
    kind = node.nodeName()
    # ``a != b`` parses as ``NOT a = b``, but unlike an explicit NOT, both nodes share a start index.
    if kind == "Not" and node.child().nodeName() == "EqualTo":
        if node.origin().startIndex() == node.child().origin().startIndex():
            return "!="
    return node.nameParts().last().lower() if kind == "UnresolvedFunction" else kind


def _seq_to_list(scala_seq) -> list:
    return [scala_seq.apply(i) for i in range(scala_seq.size())]
