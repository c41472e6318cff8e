"""Binary serialization of float64 arrays, so Spark can move them without per-element overhead."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def pack_numbers(values: np.ndarray) -> pa.RecordBatch:
    """Serialize ``values`` into a single-row batch with a binary ``numbers`` column."""
    return pa.record_batch({"numbers": [values.astype(np.float64).tobytes()]})


def unpack_numbers(rows: pa.RecordBatch | pa.Table) -> Iterator[np.ndarray]:
    """Deserialize each row's ``numbers`` value into a float64 array."""
    return (np.frombuffer(blob.as_py(), np.float64) for blob in rows["numbers"])
