"""Compute partial trie nodes for a bounded block of sorted conversations within one task.

`build_prefix_trie` merges the results across blocks.
"""

import numpy as np
import pyarrow as pa

from backtrail.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    get_bytes_and_offsets,
    segment_ids,
)
from backtrail.llm.sparse_table import SparseTable

DIGEST_BYTES = 16

# Each block emits a partial aggregate per node. Metrics in `SUM_COLUMNS` are summed across blocks.
SUM_COLUMNS = ("n_convs", "n_ends", "n_children", "n_leaves", "saved_bytes")
PARTIAL_NODE_SCHEMA = (
    "depth long, first_rank long, conv_id long, parent_rank long, parent_conv_id long,"
    f" {' long, '.join(SUM_COLUMNS)} long, opens boolean, at_edge boolean, end_ids array<long>"
)


def node_shares(block: pa.Table) -> pa.Table:
    """Return one partial aggregate per trie node, over its range of conversations in the block.

    Each conversation has a `conv_id`, a `rank`, a `path` of turn digests and the turn `sizes`.
    The first row also has the preceding path in `before`, unless it is the first row overall.
    """
    block = block.sort_by("rank").combine_chunks()
    conv_ids = block["conv_id"].to_numpy()
    first_rank = block["rank"][0].as_py()
    previous_path = block["before"].chunk(0)[:1]
    paths = pa.concat_arrays([previous_path.fill_null(b""), block["path"].chunk(0)])
    lcp, all_lengths = _common_prefix_lengths(paths)
    lengths = all_lengths[1:]
    previous_lengths = all_lengths[:-1]

    # A conversation's candidate nodes range from its longest common prefix (LCP) to its full path.
    min_depth = np.concatenate([[0], lcp[1:]])
    offsets = sizes_to_offsets(lengths - min_depth + 1)
    conv_idx = segment_ids(offsets)
    depth = np.arange(offsets[-1]) - offsets[conv_idx] + min_depth[conv_idx]
    lcp_table = SparseTable(lcp)
    left = np.maximum(lcp_table.run_starts(conv_idx + 1, depth) - 1, 0)
    right = lcp_table.run_ends(conv_idx + 1, depth) - 1
    min_conv_ids = SparseTable(conv_ids).minima(left, right)

    # Keep each node's candidate from its first conversation. The preceding candidate is its parent.
    nodes = np.flatnonzero(left == conv_idx)
    node_idx = np.searchsorted(nodes, offsets[left] + depth - min_depth[left])
    first = left[nodes]
    last = right[nodes]
    depth = depth[nodes]
    is_root, parents = depth == 0, nodes - 1
    starts_in_block = (depth > lcp[first]) | (is_root & (previous_path.null_count == 1))
    terminal_nodes = node_idx[offsets[1:] - 1]
    n_ends = np.bincount(terminal_nodes, minlength=len(nodes))

    def sum_excluding_first(values: np.ndarray) -> np.ndarray:
        """Sum over each node's conversations except its first, which may be in an earlier block."""
        cumsum = sizes_to_offsets(values)
        return cumsum[last + 1] - cumsum[first + starts_in_block]

    byte_offsets = sizes_to_offsets(block["sizes"].chunk(0).flatten().to_numpy())
    starts = sizes_to_offsets(lengths)[:-1]
    duplicate_bytes = sum_excluding_first(
        byte_offsets[starts + lcp] - byte_offsets[starts]
    )
    ancestor_bytes = (
        byte_offsets[starts[first] + np.maximum(depth - 1, 0)]
        - byte_offsets[starts[first]]
    )
    return pa.table(
        {
            "depth": depth,
            "first_rank": first_rank + first,
            "conv_id": min_conv_ids[nodes],
            "parent_rank": pa.array(first_rank + left[parents], mask=is_root),
            "parent_conv_id": pa.array(min_conv_ids[parents], mask=is_root),
            "n_convs": last - first + 1,
            "n_ends": n_ends,
            "n_children": np.bincount(
                node_idx[parents[starts_in_block & ~is_root]], minlength=len(nodes)
            ),
            "n_leaves": starts_in_block + sum_excluding_first(lcp < previous_lengths),
            "saved_bytes": duplicate_bytes
            - (last + 1 - first - starts_in_block) * ancestor_bytes,
            "opens": starts_in_block,
            "at_edge": ~starts_in_block | (last == len(conv_ids) - 1),
            "end_ids": to_list_array(conv_ids, sizes_to_offsets(n_ends)),
        }
    )


def _common_prefix_lengths(paths: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the longest common prefix lengths of adjacent paths and all path lengths, in turns."""
    data, offsets = get_bytes_and_offsets(paths)
    digests = data.view(f"V{DIGEST_BYTES}")
    offsets = offsets // DIGEST_BYTES
    lengths = np.diff(offsets)
    lcp = np.minimum(lengths[:-1], lengths[1:])
    pair_offsets = sizes_to_offsets(lcp)
    pair_idx = segment_ids(pair_offsets)
    turn_idx = np.arange(pair_offsets[-1]) - pair_offsets[pair_idx]
    is_mismatch = (
        digests[offsets[pair_idx] + turn_idx]
        != digests[offsets[pair_idx + 1] + turn_idx]
    )
    np.minimum.at(lcp, pair_idx[is_mismatch], turn_idx[is_mismatch])
    return lcp, lengths
