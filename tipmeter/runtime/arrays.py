"""Serialization and caching helpers for RDDs of NumPy arrays that are reused across jobs."""

import pickle
import sys

from pyspark import RDD, cloudpickle
from pyspark.serializers import FramedSerializer

# Pickle this module by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ALIGNMENT = 8


class ArraySerializer(FramedSerializer):
    """Serializer that stores arrays as out-of-band pickle buffers for zero-copy reads."""

    def dumps(self, obj: object) -> bytes:
        buffers, chunks, slices, offset = [], [], [], 0
        pickled = pickle.dumps(obj, protocol=5, buffer_callback=buffers.append)
        for buffer in map(pickle.PickleBuffer.raw, buffers):
            padding = bytes(-len(buffer) % _ALIGNMENT)
            chunks += buffer, padding
            slices.append(slice(offset, offset + len(buffer)))
            offset += len(buffer) + len(padding)
        return b"".join(
            [*chunks, pickle.dumps((pickled, slices)), offset.to_bytes(_ALIGNMENT)]
        )

    def loads(self, frame: bytes) -> object:
        view = memoryview(frame)
        footer_offset = int.from_bytes(frame[-_ALIGNMENT:])
        pickled, slices = pickle.loads(view[footer_offset:])
        return pickle.loads(
            pickled, buffers=[view[buffer_slice] for buffer_slice in slices]
        )


def reserialize_unbatched(rdd: RDD) -> RDD:
    """Reserialize an RDD with `ArraySerializer`, which makes its arrays read-only.

    Two such RDDs can be zipped without being reserialized again.
    """
    return rdd._reserialize(ArraySerializer())


def fill_cache(rdd: RDD) -> None:
    """Materialize a persisted RDD with a JVM-side count, avoiding a round trip to Python."""
    rdd._jrdd.count()
