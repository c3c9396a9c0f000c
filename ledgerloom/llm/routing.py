"""Multi-hop shuffle that routes table columns to many destinations while keeping messages large.

If every table sent a message to every destination, the message count would grow quadratically with
the data. Instead, each table is split into at most ``FAN_OUT`` messages, one per destination group.
*Relay* stages merge each group's messages and split them again, until each group is a single
destination. No relay is needed when there are few destinations. Every column is delivered exactly
once, regardless of its path.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import count, groupby
from math import ceil
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from ledgerloom.llm.batches import map_rows
from ledgerloom.llm.ngrams import pack_by_shard, hash_ngrams, unpack

FAN_OUT = 64
MESSAGES = "address long, kind long, packed binary"

_MERGED_COLUMNS = 2**19


class Route(NamedTuple):
    """A routing plan that sends each table column to the destination computed by ``address``.

    The first ``order`` rows of each table are words. Columns in the same message that share an
    address are never split across messages.
    """

    address: Callable[[np.ndarray], np.ndarray]
    order: int
    relays: int
    fan_out: int

    @classmethod
    def to(cls, num_destinations: int, address: Callable, order: int = 0) -> "Route":
        """Build the route that reaches ``num_destinations`` with the fewest relay stages."""
        hops = next(hops for hops in count(1) if FAN_OUT**hops >= num_destinations)
        return cls(address, order, hops - 1, ceil(num_destinations ** (1 / hops)))

    def sent(self, table: np.ndarray, kind: int = 0, hop: int = 0) -> Iterator[tuple]:
        """Partition a table into ``MESSAGES`` rows. Only tables of the same ``kind`` are merged."""
        groups = self.address(table)
        if hop < self.relays:
            groups = hash_ngrams([groups, np.zeros_like(groups)]) >> 20
            groups %= self.fan_out ** (hop + 1)
        return (
            (group, kind, packed)
            for group, packed in pack_by_shard(groups, table, self.order)
        )

    def delivered(self, messages: DataFrame) -> DataFrame:
        """Run messages through the relay stages so that each has its final destination address."""
        for hop in range(1, self.relays + 1):
            # Rebalance to spread a group across tasks. Sort so merges are deterministic on retry.
            rebalanced_df = messages.hint("rebalance", "address")
            sorted_df = rebalanced_df.sortWithinPartitions(
                "address", "kind", xxhash64("packed")
            )
            messages = map_rows(
                sorted_df, partial(_forward_messages, route=self, hop=hop), MESSAGES
            )
        return messages


def coalesce_packed_tables(
    payloads: Iterable[bytes], target_columns: int = _MERGED_COLUMNS
) -> Iterator[np.ndarray]:
    """Unpack equal-height tables and concatenate consecutive ones to reach ``target_columns``."""
    buffer, num_columns = [], 0
    for table in map(unpack, payloads):
        buffer.append(table)
        if (num_columns := num_columns + table.shape[1]) >= target_columns:
            yield np.hstack(buffer)
            buffer, num_columns = [], 0
    if buffer:
        yield np.hstack(buffer)


def _forward_messages(
    messages: Iterable[tuple], route: Route, hop: int
) -> Iterator[tuple]:
    for (_, kind), group in groupby(messages, itemgetter(0, 1)):
        for table in coalesce_packed_tables(map(itemgetter(2), group)):
            yield from route.sent(table, kind, hop)
