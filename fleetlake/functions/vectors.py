"""Build feature vectors in Spark SQL to avoid serialising rows to Python."""

from pyspark.ml.linalg import VectorUDT

from fleetlake.schemas import build_schema


def sparse_vector_sql(size: int, indices: str, values: str) -> str:
    """Build SQL for a sparse vector from SQL expressions for its ascending indices and its values.

    Spark SQL has no vector constructor, but `from_json` can deserialise a vector.
    """
    fields = f"'type', 0, 'size', {size}, 'indices', {indices}, 'values', {values}"
    json_expr = f"to_json(named_struct('vector', named_struct({fields})))"
    return f"from_json({json_expr}, '{build_schema(vector=VectorUDT()).json()}').vector"
