"""Command-line interface, with subcommands grouped into modules by execution mode."""
