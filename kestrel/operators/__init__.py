"""Table operators: flights, web logs, features, models, evaluation, plus global ordering,
size-checked broadcast joins and small relational helpers."""
