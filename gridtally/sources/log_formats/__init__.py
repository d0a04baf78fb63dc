"""Built-in log formats. See ``base.LogFormat`` to add a custom format."""

from pyspark.sql import DataFrame

from gridtally.sources.log_formats.base import FAILED, IGNORED, PARSED, LogFormat, judge
from gridtally.sources.log_formats.gateway import GATEWAY
from gridtally.sources.log_formats.htcondor import HTCONDOR
from gridtally.sources.log_formats.lsf import LSF
from gridtally.sources.log_formats.pbs import PBS
from gridtally.sources.log_formats.sge import build_sge_format
from gridtally.sources.log_formats.slurm import SLURM

__all__ = [
    "FAILED",
    "GATEWAY",
    "IGNORED",
    "PARSED",
    "LogFormat",
    "built_in_formats",
    "judge",
    "scheduler_formats",
]


def scheduler_formats(host_multipliers: DataFrame | None = None) -> list[LogFormat]:
    """Return the formats that produce batch events. Only Grid Engine uses ``host_multipliers``."""
    return [PBS, LSF, build_sge_format(host_multipliers), SLURM, HTCONDOR]


def built_in_formats(host_multipliers: DataFrame | None = None) -> list[LogFormat]:
    """Return the scheduler formats and the gateway format."""
    return [*scheduler_formats(host_multipliers), GATEWAY]
