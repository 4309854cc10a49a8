$files,
$usable
