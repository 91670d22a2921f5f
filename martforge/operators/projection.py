"""Select, rename and cast columns. Columns are always matched by exact name, never by position."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    map_filter,
    raise_error,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from martforge.functions.names import quoted_col, quote_identifier, require_columns
from martforge.functions.numbers import try_cast_lossless

DOCUMENT_ID = "_id"

_PathTree = dict[str, "_PathTree"]


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns. Unknown names raise an error so that a typo cannot silently leave a column in place."""
    require_columns(df, columns)
    return df.drop(*columns) if columns else df


def select_and_rename(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Select and rename the mapped columns, in mapping order. Missing columns become null string columns."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"{quote_identifier(old) if old in existing_columns else 'string(NULL)'} AS {quote_identifier(new)}"
            for old, new in renames.items()
        )
    )


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a column with each one's name. Missing columns are filled with nulls."""
    labelled_dfs = (
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled_dfs
    )


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the columns that appear in ``schema`` to its types. An invalid or lossy cast fails the job."""
    casts = {
        field.name: _cast_or_fail(field, schema[field.name].dataType)
        for field in df.schema
        if field.name in schema.names
        and field.dataType.simpleString() != schema[field.name].dataType.simpleString()
    }
    return df.withColumns(casts) if casts else df


def _cast_or_fail(field: StructField, target_type: DataType) -> Column:
    value = quoted_col(field.name)
    error_message = concat(
        lit(f"{field.name} does not fit {target_type.simpleString()}: "),
        value.cast("string"),
    )
    return when(
        value.isNotNull(),
        coalesce(
            try_cast_lossless(value, field.dataType, target_type),
            raise_error(error_message),
        ),
    )


def align_to_schema(
    df: DataFrame,
    schema: StructType,
    drop: Sequence[str] = (),
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Apply ``drop`` and ``renames``, then conform ``df`` to the columns and types of ``schema``.

    Missing columns are filled with nulls, and columns not in the schema are dropped.
    """
    df = drop_columns(df, drop)
    if renames:
        require_columns(df, renames)
        df = df.toDF(*(renames.get(name, name) for name in df.columns))
    existing_columns = set(df.columns)
    cast_df = cast_to_schema(
        df.selectExpr(
            *(
                quote_identifier(name)
                for name in schema.names
                if name in existing_columns
            )
        ),
        schema,
    )
    missing_columns = {
        field.name: lit(None).cast(field.dataType)
        for field in schema
        if field.name not in existing_columns
    }
    return (
        cast_df.withColumns(missing_columns).selectExpr(
            *map(quote_identifier, schema.names)
        )
        if missing_columns
        else cast_df
    )


def project_fields(
    df: DataFrame, projection: Mapping[str, bool], keep: Sequence[str] = ()
) -> DataFrame:
    """Select only the document fields mapped to true, or drop those mapped to false.

    Dotted paths refer to fields nested in objects and arrays of objects. ``_id`` is kept unless excluded, and is
    the only field exempt from the rule against mixing inclusion and exclusion. The columns in ``keep`` are not
    document fields and are always retained.
    """
    if not projection:
        return df
    paths = {
        path: bool(included)
        for path, included in projection.items()
        if path != DOCUMENT_ID
    }
    if len(set(paths.values())) > 1:
        raise ValueError(
            f"a projection cannot mix included and excluded fields other than {DOCUMENT_ID}"
        )
    include_id = bool(projection.get(DOCUMENT_ID, True))
    include = next(iter(paths.values()), include_id)
    tree = _build_path_tree(
        [
            *paths,
            *([DOCUMENT_ID] if include_id == include else []),
            *(keep if include else []),
        ]
    )
    fields = {
        field.name: (quoted_col(field.name), field.dataType) for field in df.schema
    }
    return df.select(*_project_columns(fields, tree, include))


def _build_path_tree(paths: Sequence[str]) -> _PathTree:
    """Parse dotted paths into nested dicts, where an empty dict represents the entire field."""
    tree: _PathTree = {}
    for path in paths:
        if any(path.startswith(f"{other}.") for other in paths):
            raise ValueError(
                f"the projection names both {path} and a field that holds it"
            )
        node = tree
        for segment in path.split("."):
            node = node.setdefault(segment, {})
    return tree


def _project_columns(
    fields: Mapping[str, tuple[Column, DataType]], tree: _PathTree, include: bool
) -> list[Column]:
    projected_columns = []
    for name, (value, data_type) in fields.items():
        if tree.get(name):
            projected_columns.append(
                _project_nested(value, data_type, tree[name], include).alias(name)
            )
        elif (name in tree) == include:
            projected_columns.append(value.alias(name))
    return projected_columns


def _project_nested(
    value: Column, data_type: DataType, tree: _PathTree, include: bool
) -> Column:
    if isinstance(data_type, ArrayType):
        return transform(
            value,
            lambda element: _project_nested(
                element, data_type.elementType, tree, include
            ),
        )
    if isinstance(data_type, StructType):
        fields = {
            field.name: (value[field.name], field.dataType) for field in data_type
        }
        return when(value.isNotNull(), struct(*_project_columns(fields, tree, include)))
    if isinstance(data_type, MapType) and not any(tree.values()):
        return map_filter(value, lambda key, _: key.isin(*tree) == include)
    raise ValueError(
        f"cannot project {', '.join(tree)} within a value of type {data_type.simpleString()}"
    )
