"""hoplens: Internet path measurements as Spark DataFrame jobs.

Capture files of probe answers (FIEs), probing directives (PDs), an orchestrator
event log, packed captures of the older system, routing-table dumps and a cloud
fleet inventory are loaded as DataFrames, validated, decoded and joined into
forwarding-decision-handle (FDH) histories, probe covers, agent histories and
prefix-origin tables. Every job is a plain DataFrame / SQL plan; Python runs
only for small per-value helpers (IP text) and per-group greedy choices.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    # Functions of this package that run inside Spark tasks (Arrow UDFs, grouped
    # pandas functions) are serialized with their code, so executors need no
    # installed copy of the package.
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
