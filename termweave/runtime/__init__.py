"""What jobs need from the cluster: a session, shared files, scratch tables and parallel actions."""
