"""Schema inference for JSON objects: the types found at each path."""

import json

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SHAPE_TYPE = "ARRAY<ARRAY<STRING>>"


def json_shape(text: Column | str) -> Column:
    """Return a JSON object's sorted, distinct ``[path, type]`` pairs as a JSON string, or null for other input.

    Paths look like ``items[].sku``. Payloads with the same schema produce the same string, making it a
    low-cardinality grouping key. This is a Python UDF because Spark expressions can't traverse arbitrary nesting.
    """

    # Nested so that it is pickled by value and executors don't need the package installed.
    @arrow_udf("string")
    def infer_shapes(json_strings: pa.Array) -> pa.Array:
        type_names = {
            dict: "object",
            list: "array",
            str: "string",
            float: "number",
            bool: "boolean",
            type(None): "null",
        }
        shape_cache = {}

        def reject_constant(constant):
            raise ValueError(f"{constant} is not JSON")

        decode = json.JSONDecoder(
            parse_int=float, parse_constant=reject_constant
        ).decode

        def infer_shape(json_string):
            try:
                root = decode(json_string or "")
            except (ValueError, RecursionError):
                return None
            if type(root) is not dict:
                return None
            nodes = list(root.items())
            for path, value in nodes:
                if type(value) is dict:
                    nodes += [(f"{path}.{key}", child) for key, child in value.items()]
                elif type(value) is list:
                    nodes += [(f"{path}[]", child) for child in value]
            path_types = frozenset(
                (path, type_names[type(value)]) for path, value in nodes
            )
            if path_types not in shape_cache:
                shape_cache[path_types] = json.dumps(sorted(path_types))
            return shape_cache[path_types]

        return pa.array(
            [infer_shape(json_string) for json_string in json_strings.to_pylist()],
            pa.string(),
        )

    return infer_shapes(text)
