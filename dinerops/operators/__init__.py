"""DataFrame operators: call ordering, numbering, the business procedures as
set-based jobs, loads, migration, integrity checks and the access audit."""
