"""NumPy implementation of the `routes` iterations for one area, using only numeric load data."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def _sort_descending(
    values: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort positive values descending with their load indices, breaking ties by lowest index."""
    index_bits = int(indices.max()).bit_length()
    if int(values.max()).bit_length() + index_bits > 62:
        order = np.lexsort((indices, -values))
        return values[order], indices[order]
    # Sorting value and index packed into one integer is many times faster than a stable sort.
    packed = np.sort((-values << index_bits) | indices)
    return -(packed >> index_bits), packed & ((1 << index_bits) - 1)


def _match_loads_to_capacity(
    spare_ml: np.ndarray, targets: np.ndarray, load_ml: np.ndarray, sources: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Match loads to spare capacity in one pass and return the paired source and target indices."""
    has_capacity = spare_ml >= load_ml.min()
    spare_ml, targets = _sort_descending(spare_ml[has_capacity], targets[has_capacity])
    load_ml, sources = _sort_descending(load_ml, sources)
    capacity_end = spare_ml.cumsum()
    load_end = load_ml.cumsum()
    num_candidates = load_end.searchsorted(capacity_end[-1], "right")
    interval_idx = capacity_end.searchsorted(
        (load_end - load_ml)[:num_candidates], "right"
    )
    fits = load_end[:num_candidates] <= capacity_end[interval_idx]
    return sources[:num_candidates][fits], targets[interval_idx[fits]]


def consolidate_area(area: pa.Table, low_cost_fractions: Sequence[float]) -> pa.Table:
    """Return each load in an area with its final truck assignment, or nulls if unassigned."""
    sort_keys = [("id_veiculo", "ascending"), ("left_behind", "ascending")]
    area = area.sort_by(sort_keys)
    ml = area["ml"].to_numpy().copy()
    tank_ml = area["tank_ml"].to_numpy()
    has_truck = area["left_behind"].is_null().to_numpy()
    trucks_by_cost = np.lexsort((-tank_ml, area["custo_fixo_km"].to_numpy()))
    trucks_by_cost = trucks_by_cost[has_truck[trucks_by_cost]]
    parent = np.arange(len(area))
    is_unmerged = np.ones(len(area), bool)

    # In the first phase (None), every truck is a target and only overflow loads are reassigned.
    for fraction in (None, *low_cost_fractions):
        targets = trucks_by_cost[is_unmerged[trucks_by_cost]]
        sources = np.flatnonzero(~has_truck) if fraction is None else targets[:0]
        trucks = len(targets)
        while True:
            if fraction is not None:
                num_low_cost = math.ceil(trucks * fraction)
                targets, sources = targets[:num_low_cost], np.concatenate(
                    [sources, targets[num_low_cost:]]
                )
            spare_ml = tank_ml[targets] - ml[targets]
            # Spare capacity only decreases, so loads that fit no target can be pruned.
            sources = sources[
                is_unmerged[sources] & (ml[sources] <= spare_ml.max(initial=0))
            ]
            if not len(sources):
                break
            moved, destinations = _match_loads_to_capacity(
                spare_ml, targets, ml[sources], sources
            )
            np.add.at(ml, destinations, ml[moved])
            parent[moved], is_unmerged[moved] = destinations, False
            trucks -= len(moved)

    while not is_unmerged[parent].all():
        parent = parent[parent]
    trucks = pa.array(parent, mask=~has_truck[parent])
    return (
        area.select(["data_operacao", "id_veiculo", "left_behind"])
        .append_column("planned_id_veiculo", area["id_veiculo"].take(trucks))
        .append_column("planned_tank_l", area["capacidade_carga_l"].take(trucks))
        .append_column("planned_cost", area["custo_fixo_km"].take(trucks))
    )
