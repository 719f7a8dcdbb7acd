-- Active PostgreSQL monitoring targets without secrets.
SELECT id, nombre, host, port, database_name, user_name
FROM db_connections WHERE motor = 'POSTGRESQL' AND status = 'ACTIVE'
