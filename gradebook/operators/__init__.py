"""DataFrame operators: joins, reports, directories, validation, mutations and audits."""
