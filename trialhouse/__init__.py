"""A Spark warehouse and analytics library for clinical-trial registry data."""

from trialhouse.sources.tables import StagingFolder, StagingFrames
from trialhouse.sources.warehouse import Warehouse

__all__ = ["StagingFolder", "StagingFrames", "Warehouse"]
