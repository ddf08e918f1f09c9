"""Conversion of trained trees to an MLlib model that can be saved and run in the executor JVMs."""

import json
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import DecisionTreeRegressionModel, GBTRegressionModel
from pyspark.sql import SparkSession
from pyspark.sql.types import ArrayType

from tipmeter.models.splits import Split
from tipmeter.runtime import filesystem
from tipmeter.runtime.scratch import create_literal_df, work_folder
from tipmeter.schemas import DOUBLE, INT, LONG, STRING, struct

GBTModel = GBTClassificationModel | GBTRegressionModel

_TREES_SCHEMA = struct(treeID=INT, metadata=STRING, weights=DOUBLE)
_NODES_SCHEMA = struct(
    treeID=INT,
    nodeData=struct(
        id=INT,
        prediction=DOUBLE,
        impurity=DOUBLE,
        impurityStats=ArrayType(DOUBLE),
        rawCount=LONG,
        gain=DOUBLE,
        leftChild=INT,
        rightChild=INT,
        split=struct(
            featureIndex=INT,
            leftCategoriesOrThreshold=ArrayType(DOUBLE),
            numCategories=INT,
        ),
    ),
)

# Node variance is not computed because neither predictions nor feature importances need it.
_UNKNOWN = float("nan")


class Node(NamedTuple):
    """A tree node with its trip count, residual sum and, for internal nodes, its split."""

    trips: float
    total: float
    split: Split | None = None
    gain: float = -1.0

    @property
    def value(self) -> float:
        return self.total / self.trips


# The root is node 1, and node n has the children 2n and 2n + 1.
Tree = dict[int, Node]


# PySpark's param discovery evaluates every attribute of a model except plain properties.
class _Classifier(GBTClassificationModel):
    @property
    def trees(self) -> list[DecisionTreeRegressionModel]:
        return super().trees


class _Regressor(GBTRegressionModel):
    @property
    def trees(self) -> list[DecisionTreeRegressionModel]:
        return super().trees


_LAZY_MODEL_CLASSES = {
    GBTClassificationModel: _Classifier,
    GBTRegressionModel: _Regressor,
}


def to_mllib_model(
    spark: SparkSession,
    model_class: type[GBTModel],
    weighted_trees: Sequence[tuple[Tree, float]],
    num_features: int,
    params: dict,
) -> GBTModel:
    """Write the trees and their weights in MLlib's persistence format and load them as a model."""
    tree_rows = [
        {
            "treeID": tree_id,
            "metadata": _metadata_json(
                spark, "regression.DecisionTreeRegressionModel", {}
            ),
            "weights": weight,
        }
        for tree_id, (_, weight) in enumerate(weighted_trees)
    ]
    node_rows = [
        {"treeID": tree_id, "nodeData": node}
        for tree_id, (tree, _) in enumerate(weighted_trees)
        for node in _node_rows(tree)
    ]
    class_name = (
        f"{model_class.__module__.removeprefix('pyspark.ml.')}.{model_class.__name__}"
    )
    params = params | {"impurity": "variance"}
    metadata = _metadata_json(
        spark,
        class_name,
        params,
        numFeatures=num_features,
        numTrees=len(weighted_trees),
    )
    with work_folder(spark, "trees") as model_dir:
        filesystem.write_text(spark, f"{model_dir}/metadata/part-00000", metadata)
        for subdir, rows, schema in (
            ("treesMetadata", tree_rows, _TREES_SCHEMA),
            ("data", node_rows, _NODES_SCHEMA),
        ):
            create_literal_df(spark, rows, schema).coalesce(1).write.parquet(
                f"{model_dir}/{subdir}"
            )
        return load_gbt_model(model_class, model_dir)


def load_gbt_model(model_class: type[GBTModel], path: str) -> GBTModel:
    """Load a saved model. Its individual trees are fetched lazily from the JVM."""
    model = _LAZY_MODEL_CLASSES[model_class](model_class.read()._jread.load(path))
    model._transfer_params_from_java()
    return model


def _metadata_json(
    spark: SparkSession, class_name: str, params: dict, **extra_metadata: int
) -> str:
    return json.dumps(
        {
            "class": f"org.apache.spark.ml.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": f"{class_name.partition('.')[2]}_{uuid.uuid4().hex[-12:]}",
            "paramMap": params,
            "defaultParamMap": {},
            **extra_metadata,
        }
    )


def _node_rows(tree: Tree) -> Iterator[dict]:
    node_ids = {heap_index: i for i, heap_index in enumerate(sorted(tree))}
    for heap_index, node in tree.items():
        yield {
            "id": node_ids[heap_index],
            "prediction": node.value,
            "impurity": _UNKNOWN,
            "impurityStats": [node.trips, node.total, _UNKNOWN],
            "rawCount": int(node.trips),
            "gain": node.gain,
            "leftChild": node_ids.get(2 * heap_index, -1),
            "rightChild": node_ids.get(2 * heap_index + 1, -1),
            "split": {
                "featureIndex": node.split.slot if node.split else -1,
                "leftCategoriesOrThreshold": (
                    [node.split.threshold] if node.split else []
                ),
                "numCategories": -1,
            },
        }
