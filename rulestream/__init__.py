"""Rule matching and alerting over JSON event topics, built on Spark DataFrames.

Rules are data: versioned trees of equality, regular-expression and numeric
conditions that a control topic adds or replaces while the job runs.  The
package keeps the rule history, acknowledges rule changes, matches each event
against the rules in force when it arrived, sets aside records it cannot
evaluate and emits one alert per (event, rule) match.  The same functions serve
batch replays and Structured Streaming micro-batches.
"""

JOB_VERSION = "rulestream-0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python workers need no install."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
