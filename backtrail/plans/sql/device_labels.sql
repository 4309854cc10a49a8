SELECT *, MAP {2: 'Disk', 102: 'Disk', 5: 'Tape', 105: 'Tape'}[device_type] AS device_label
FROM backup_media
