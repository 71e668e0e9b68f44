"""Run a corpus query from the command line."""

from tallydock.cli import main
from tallydock.commands import discover_commands
from tallydock.llm import queries

main(offered=discover_commands(queries))
