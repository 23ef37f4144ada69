"""Multi-hop shuffle routing that bounds the fan-in of each destination.

A direct shuffle produces senders * destinations packed batches, and the destination of a hot key
receives one from every sender. A *relay* covers a span of consecutive destinations and serves one
in `span` senders, so it receives as many records as a destination would. It merges them and
forwards them to narrower spans. Fan-in and fan-out at each hop are bounded by roughly `fan_in`.
"""

import numpy as np

FAN_IN = 8192


def relay_spans(num_destinations: int, fan_in: int = FAN_IN) -> list[int]:
    """Return the span of each hop, ending in 1. Up to `fan_in` destinations need only one hop."""
    if fan_in < 2:
        raise ValueError("A relay must merge at least two senders")
    num_hops = 1
    while fan_in**num_hops < num_destinations:
        num_hops += 1
    radix = next(
        radix for radix in range(1, fan_in + 1) if radix**num_hops >= num_destinations
    )
    return [radix**remaining_hops for remaining_hops in reversed(range(num_hops))]


def next_hop(destinations: np.ndarray, span: int, sender: int) -> np.ndarray:
    """Return the next-hop address for each destination. Relays pass their address as `sender`."""
    return destinations // span * span + sender % span
