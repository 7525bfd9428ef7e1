"""failscope: point-in-time features, labels, models and alerts over daily
equipment telemetry (hard-disk SMART logs), built on Spark DataFrames.

Every operator is a ``DataFrame -> DataFrame`` function that composes with
``DataFrame.transform``; ``failscope.plans`` wires them into the jobs a
reliability team runs (ingest, feature tables, labels, training, alerts).
"""

from failscope.spec import PanelSpec, DISK

__all__ = ["PanelSpec", "DISK"]
