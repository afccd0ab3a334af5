"""The jobs a data team runs: loads, snapshot refresh, audits and the daily run."""
