"""All named queries. Each takes a session and a folder of tables, and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from staymart.analyses import queries as analyses
from staymart.models import queries as models
from staymart.plans import queries as plans
from staymart.sources import queries as sources

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (sources, plans, analyses, models)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}
