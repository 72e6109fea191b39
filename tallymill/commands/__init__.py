"""Job entry points that take paths and simple values, for use from the CLI or a scheduler.

Every public function in these modules is a command. It takes a SparkSession as its first argument
and returns a DataFrame; its docstring is used as the CLI help text.
"""

from tallymill.commands import (
    gdp,
    profiles,
    queries,
    streams,
    texts,
    trade,
    trips,
    tweets,
    upkeep,
)
from tallymill.registry import list_public_functions

COMMANDS = [
    command
    for module in (trips, gdp, tweets, texts, profiles, trade, streams, queries, upkeep)
    for command in list_public_functions(module)
]
