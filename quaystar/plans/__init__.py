"""The lost-property star schema, its build, and the queries over it."""
