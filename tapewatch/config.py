"""Thresholds, weights and defaults shared by the jobs, in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Params:
    # Book risk score weights (absolute price units) and fixed scores.
    spread_weight: float = 10.0
    imbalance_weight: float = 50.0
    cancel_weight: float = 30.0
    one_sided_score: float = 5000.0
    crossed_score: float = 10000.0
    # A book is quiet when a side is missing or the spread reaches this limit.
    quiet_spread: float = 2.0
    # Spread feature value used when a side is missing.
    missing_spread: float = 10000.0
    # Suspect band: bids priced at or above (1 - band) x best bid.
    suspect_band: float = 0.01
    # Default market-order size of a book.
    market_volume: int = 1000
    # Noise price bands around the best prices, and rounding of noise prices.
    noise_bid_floor: float = 0.95
    noise_ask_cap: float = 1.05
    noise_decimals: int = 1
    # Feed scaling: quantity x volume_scale, rounded half to even.
    volume_scale: float = 100.0
    # Prices are snapped to this many decimals, half away from zero.
    price_decimals: int = 8
    # Spoofing filter gate and red-flag risk.
    gate_threshold: float = 0.6
    red_flag_risk: float = 30.0
    # Micro-batch length used to cut feed batches at snapshots (ms).
    batch_ms: int = 5000


DEFAULT = Params()
