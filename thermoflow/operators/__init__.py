"""DataFrame operators: windows and the halving fold, rule tables and the change join,
throttles and cooldowns, notification rendering."""
