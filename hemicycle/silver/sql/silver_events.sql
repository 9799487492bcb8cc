SELECT * EXCLUDE (hosts), len(hosts)::INTEGER AS n_orgaos FROM sittings
