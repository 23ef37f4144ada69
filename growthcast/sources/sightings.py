"""Deduplicate file names across directory listings, with state bounded by the directory's size.

A file's modification time doesn't indicate when it arrived, so processed files are tracked by name.
A name only needs tracking while its file exists. Each listing compacts the state down to recently
seen names, at 24 bytes each.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# File names are hashed into this many state keys. Changing it breaks existing checkpoints.
_SHARDS = 1024
SEEN_FILE_DTYPE = np.dtype([("fingerprint", "S16"), ("tick", "i8")])


def compact_seen_files(
    seen_files: np.ndarray, fingerprints: np.ndarray, tick: int, ttl_ticks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the compacted state after a listing, and a mask of which `fingerprints` are new."""
    seen_files = seen_files[tick - seen_files["tick"] <= ttl_ticks]
    listed_files = np.empty(len(fingerprints), SEEN_FILE_DTYPE)
    listed_files["fingerprint"], listed_files["tick"] = fingerprints, tick
    missing_files = seen_files[~np.isin(seen_files["fingerprint"], fingerprints)]
    return np.concatenate([missing_files, listed_files]), ~np.isin(
        fingerprints, seen_files["fingerprint"]
    )


def deduplicate_listings(listings: DataFrame, ttl_ticks: int) -> DataFrame:
    """Emit new file names from a stream of file_name and tick, with one listing per micro-batch.

    A name missing from `ttl_ticks` consecutive listings expires and counts as new if it reappears.
    """

    def update_state(
        _, batches: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        listing = pd.concat(batches)
        seen_files = np.frombuffer(
            state.get[0] if state.exists else b"", SEEN_FILE_DTYPE
        )
        fingerprints = np.frombuffer(
            b"".join(listing["fingerprint"]), SEEN_FILE_DTYPE["fingerprint"]
        )
        new_state, is_new = compact_seen_files(
            seen_files, fingerprints, listing["tick"].iat[0], ttl_ticks
        )
        state.update((new_state.tobytes(),))
        if is_new.any():
            yield pd.DataFrame({"file_name": listing["file_name"].to_numpy()[is_new]})

    fingerprint_expr = "substr(unhex(sha2(file_name, 256)), 1, 16) AS fingerprint"
    shard_expr = f"pmod(xxhash64(file_name), {_SHARDS}) AS shard"
    shards = listings.selectExpr(
        "file_name", "tick", fingerprint_expr, shard_expr
    ).groupBy("shard")
    return shards.applyInPandasWithState(
        update_state,
        "file_name STRING",
        "sightings BINARY",
        "append",
        GroupStateTimeout.NoTimeout,
    )
