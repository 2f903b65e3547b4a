"""Quality rules from a configuration file. ``rules.toml`` documents the format."""

import json
import tomllib
from collections import defaultdict
from collections.abc import Mapping
from functools import reduce
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstone.errors import ConfigurationError
from curbstone.operators.rules import (
    InRange,
    NotNull,
    Precedes,
    Rule,
    count_rule_results,
)

_RULE_TYPES = {"not_null": NotNull, "precedes": Precedes, "in_range": InRange}


def read_rules(
    tables: Mapping[str, DataFrame], path: str | None = None
) -> dict[str, list[Rule]]:
    """Load rules by table from a TOML, JSON or YAML file, defaulting to the bundled rules.

    All rules are validated against `tables` up front, so a typo fails before any data is scanned.
    """
    file = Path(path) if path else resources.files(__package__) / "rules.toml"
    entries = _parse_rule_file(file.name, file.read_text(encoding="utf-8")).get("rules")
    if not entries:
        raise ConfigurationError(f"{file} has no rules")
    rules, seen_names = defaultdict(list), set()
    for entry in entries:
        table, rule = _build_rule(entry, tables)
        if rule.name in seen_names:
            raise ConfigurationError(f"rule {rule.name} is defined twice")
        seen_names.add(rule.name)
        rules[table].append(rule)
    return dict(rules)


def evaluate_rules(
    tables: Mapping[str, DataFrame], rules: Mapping[str, list[Rule]]
) -> DataFrame:
    """Count passed, failed and unknown results per rule, with one scan per table."""
    counts = (
        count_rule_results(tables[table], table_rules).withColumn(
            "table_name", F.lit(table)
        )
        for table, table_rules in rules.items()
    )
    return reduce(DataFrame.unionByName, counts).select(
        "rule", "table_name", "total_rows", "pass_rows", "fail_rows", "unknown_rows"
    )


def _parse_rule_file(file_name: str, text: str) -> dict:
    if file_name.endswith(".json"):
        return json.loads(text)
    if not file_name.endswith((".yaml", ".yml")):
        return tomllib.loads(text)
    try:
        import yaml
    except ImportError as error:
        raise ConfigurationError(
            f"reading {file_name} needs the package PyYAML"
        ) from error
    return yaml.safe_load(text)


def _build_rule(entry: Mapping, tables: Mapping[str, DataFrame]) -> tuple[str, Rule]:
    kwargs = dict(entry)
    name = entry.get("name")
    table = kwargs.pop("table", None)
    kind = kwargs.pop("kind", None)
    if kind not in _RULE_TYPES:
        raise ConfigurationError(f"rule {name} has the unknown kind {kind}")
    if table not in tables:
        raise ConfigurationError(f"rule {name} names the unknown table {table}")
    try:
        rule = _RULE_TYPES[kind](**kwargs)
    except TypeError as error:
        raise ConfigurationError(f"rule {name} has wrong settings: {error}") from error
    for column in rule.operands():
        if column not in tables[table].columns:
            raise ConfigurationError(
                f"rule {name} names the unknown column {table}.{column}"
            )
    return table, rule
