"""Channel layout of the wearable-sensor sample format and the two model presets.

A sample carries 34 numeric channels. Their names and spellings come from the
device's JSON format (``acceleratorMeter`` and ``eulerAngels`` are spelled that
way on the wire) and are kept as they are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Channel groups in device order: (prefix, suffixes).
CHANNEL_GROUPS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("emg_", ("0", "1", "2", "3", "4", "5", "6", "7")),
    ("normalizedQuaternion_", ("x", "y", "z", "w")),
    ("quaternion_", ("x", "y", "z", "w")),
    ("acceleratorMeter_", ("x", "y", "z")),
    ("normalizedAcceleratorMeter_", ("x", "y", "z")),
    ("gyro_", ("x", "y", "z")),
    ("normalizedGyro_", ("x", "y", "z")),
    ("eulerAngels_", ("pitch", "roll", "yaw")),
    ("normalizedEulerAngels_", ("pitch", "roll", "yaw")),
)

# All 34 channels, in device order.
CHANNELS: tuple[str, ...] = tuple(p + s for p, suffixes in CHANNEL_GROUPS for s in suffixes)

# The 20 per-sample features, in the order the per-sample model expects.
# Note that gyro comes before normalizedAcceleratorMeter here.
SAMPLE_FEATURES: tuple[str, ...] = (
    "emg_0", "emg_1", "emg_2", "emg_3", "emg_4", "emg_5", "emg_6", "emg_7",
    "acceleratorMeter_x", "acceleratorMeter_y", "acceleratorMeter_z",
    "gyro_x", "gyro_y", "gyro_z",
    "normalizedAcceleratorMeter_x", "normalizedAcceleratorMeter_y", "normalizedAcceleratorMeter_z",
    "normalizedGyro_x", "normalizedGyro_y", "normalizedGyro_z",
)

# Column that tells whether the device was moving.
ACTIVITY_CHANNEL = "gyro_x"

# Speed classes: upper bounds (exclusive) in rotations and their names.
SLOW_BELOW = 4000
MEDIUM_BELOW = 7000
CLASS_NAMES = ("slow", "medium", "fast")


def summary_feature_names() -> list[str]:
    """The 102 per-recording features: per channel group, all minima, then all means, then all maxima."""
    names = []
    for prefix, suffixes in CHANNEL_GROUPS:
        for stat in ("min", "avg", "max"):
            names.extend(f"{stat}_{prefix}{s}" for s in suffixes)
    return names


SUMMARY_FEATURES: tuple[str, ...] = tuple(summary_feature_names())

SAMPLE_CHANNELS_SCHEMA = T.StructType([T.StructField(c, T.DoubleType(), True) for c in CHANNELS])


@dataclass(frozen=True)
class Preset:
    """Parameters of one training strategy."""

    name: str
    features: tuple[str, ...]
    pca_k: int
    depth_grid: tuple[int, ...]
    num_folds: int
    seed: int = 42
    train_percent: int = 70


# One training row per sample: 20 raw channels, a rotation onto all 20 principal components.
UNAGGREGATED = Preset("unaggregated", SAMPLE_FEATURES, 20, (10, 20, 30), 10)
# One training row per recording: min/avg/max of all channels, 60 components.
AGGREGATED = Preset("aggregated", SUMMARY_FEATURES, 60, (5, 10, 20, 30), 3)
# Per-sample model over all 34 channels, otherwise as UNAGGREGATED.
UNAGGREGATED_ALL_CHANNELS = Preset("unaggregated_all_channels", CHANNELS, 20, (10, 20, 30), 10)
# Regression of the rotation count itself on single samples.
ROTATIONS = Preset("rotations", SAMPLE_FEATURES, 20, (10, 20, 30), 10)

PRESETS = {p.name: p for p in (UNAGGREGATED, AGGREGATED, UNAGGREGATED_ALL_CHANNELS, ROTATIONS)}


def preset(name: str) -> Preset:
    """Look up a preset by name; an unknown name raises ``ValueError``."""
    try:
        return PRESETS[name]
    except KeyError:
        raise ValueError(f"unknown preset {name!r}; expected one of {sorted(PRESETS)}") from None
